"""Order-line economics, daily and product P&L and customer value against plain loops over the rows."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marginflow import jobs

ZERO = Decimal(0)


def _rows(folder, table, key=None):
    """Rows of a table; of rows that share ``key`` the first."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return list({r[key]: r for r in reversed(rows)}.values()) if key else rows


def _div(a, b):
    return float(a) / float(b) if b else None


class Books:
    """The metric views of one folder, worked out row by row."""

    def __init__(self, folder):
        self.folder = folder
        orders = {o["order_id"]: o for o in _rows(folder, "fact_orders", "order_id")}
        costs = {}
        for table, key, amount in (("fact_refunds", "refund_id", "refund_amount"), ("fact_amazon_fees", "fee_id", "fee_amount"), ("fact_cogs", "cogs_id", "cogs_amount")):
            costs[table] = defaultdict(Decimal)
            for row in _rows(folder, table, key):
                costs[table][row["order_item_id"]] += row[amount]
        self.lines = []
        for line in _rows(folder, "fact_order_items", "order_item_id"):
            order = orders.get(line["order_id"])
            if order:
                refunds, fees, cogs = (costs[t][line["order_item_id"]] for t in costs)
                net = line["net_revenue_before_refunds"] - refunds
                self.lines.append(order | {
                    "order_item_id": line["order_item_id"], "product_id": line["product_id"], "units": line["quantity"], "gross_revenue": line["gross_revenue"],
                    "discounts": line["discount_amount"] + (line["coupon_amount"] or 0), "refunds": refunds, "net_revenue": net, "cogs": cogs,
                    "amazon_fees": fees, "contribution_profit_before_ads": net - cogs - fees,
                })
        ads = {}
        for ad in _rows(folder, "fact_ad_performance"):
            key = ad["date_day"], ad["campaign_id"], ad["product_id"]
            if key not in ads or ads[key]["loaded_at"] < ad["loaded_at"]:
                ads[key] = ad
        self.ads = list(ads.values())

    def profit_and_loss(self, *by):
        """Sums per day, or per day and product, after the ads of the same group."""
        spent, sales = defaultdict(Decimal), defaultdict(Decimal)
        for ad in self.ads:
            key = tuple(ad[c] for c in ("date_day", *by))
            spent[key] += ad["ad_spend"]
            sales[key] += ad["attributed_sales"]
        groups = defaultdict(list)
        for line in self.lines:
            groups[tuple(line[c] for c in ("order_date", *by))].append(line)
        for key, lines in groups.items():
            row = {m: sum(x[m] for x in lines) for m in ("gross_revenue", "discounts", "refunds", "net_revenue", "units", "cogs", "amazon_fees")}
            row |= dict(zip(("date_day", *by), key)) | {"orders": len({x["order_id"] for x in lines}), "ad_spend": spent[key]}
            before = sum(x["contribution_profit_before_ads"] for x in lines)
            profit = before - spent[key]
            row |= {"contribution_profit": profit, "contribution_margin": _div(profit, row["net_revenue"]), "tacos": _div(spent[key], row["gross_revenue"])}
            if by:
                yield row | {"profit_before_ads": before, "attributed_sales": sales[key], "acos": _div(spent[key], sales[key])}
            else:
                yield row | {"average_order_value": _div(row["net_revenue"], row["orders"])}

    def customer_values(self):
        costs = {a["customer_id"]: a["acquisition_cost"] for a in _rows(self.folder, "fact_customer_acquisition", "customer_id")}
        bought = defaultdict(list)
        for line in self.lines:
            bought[line["customer_id"]].append(line)
        for customer in _rows(self.folder, "dim_customers"):
            lines, cost = bought[customer["customer_id"]], costs.get(customer["customer_id"])
            if not lines or customer["customer_id"] not in costs:
                continue
            first = customer["first_order_date"]
            row = {c: customer[c] for c in ("customer_id", "first_order_date", "acquisition_channel", "acquisition_campaign_id", "customer_type", "subscription_status", "acquisition_event")}
            for days in (30, 60, 90):
                row[f"ltv_{days}d"] = sum((x["net_revenue"] for x in lines if first and x["order_date"] < first + timedelta(days)), ZERO)
            value, profit = (sum(x[m] for x in lines) for m in ("net_revenue", "contribution_profit_before_ads"))
            placed = len({x["order_id"] for x in lines})
            yield row | {
                "acquisition_cost": cost, "lifetime_value": value, "lifetime_profit": profit, "lifetime_orders": placed, "last_order_date": max(x["order_date"] for x in lines),
                "is_repeat_customer": placed > 1, "ltv_to_cac": _div(value, cost), "ltp_to_cac": _div(profit, cost),
            }


def _shown(value):
    return f"{float(value):.10g}" if isinstance(value, (float, Decimal)) else str(value)


def _same(df, expected):
    expected = sorted([_shown(row[c]) for c in df.columns] for row in expected)
    assert sorted([_shown(v) for v in row] for row in df.collect()) == expected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def books(request, sf_mid):
    return Books(sf_mid.replace("sf0.01", request.param))


def test_order_lines(spark, books):
    _same(jobs.order_item_economics(spark, books.folder), books.lines)


def test_daily_profit_and_loss(spark, books):
    _same(jobs.daily_business_metrics(spark, books.folder), books.profit_and_loss())


def test_product_profit_and_loss(spark, books):
    _same(jobs.product_daily_metrics(spark, books.folder), books.profit_and_loss("product_id"))


def test_customer_value(spark, books):
    _same(jobs.customer_value(spark, books.folder), books.customer_values())
