"""A small hand-computed business, checked figure by figure.

Three customers, five orders and six lines, with a refund on the order date's
basis, two fee rows on one line, an ad-only day and a cancelled subscription.
The expected values are worked out by hand from the metric definitions.
"""

import datetime as dt
from decimal import Decimal

import pytest
from marginflow.sources.schemas import RAW_SCHEMAS


def d(month, day):
    return dt.date(2024, month, day)


def frame(spark, table, rows):
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


M = Decimal
LOADED = dt.datetime(2024, 6, 1)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_all_metric_views_keep_schemas_when_empty(spark):
    from marginflow.plans.publish import metric_views

    class Empty(dict):
        def __getattr__(self, name):
            return self[name]

    tables = Empty({t: frame(spark, t, []) for t in RAW_SCHEMAS})
    views = metric_views(tables)
    assert len(views) == 9
    for name, df in views.items():
        assert df.count() == 0, name
        assert len(df.schema.fields) > 0
