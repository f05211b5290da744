"""Test analytics against reference implementations, error bounds and held-out data."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from foliomart.analytics import (
    activity,
    anomalies,
    cost_basis,
    forecast,
    performance,
    prices,
    queries,
    segments,
)
from foliomart.operators.rows import create_literal_df
from foliomart.sources import schemas
from tests.builders import equity, make_df, fx, make_models, trade
from tests.compare import DIFFERENCE_TOLERANCES, assert_same_rows, collect_tuples

START_DATE = date(2024, 1, 1)
FX_RATE = 4.0
INVALID_TRADES = [
    trade(client_id=None, ticker=None, fee_amount="2"),
    trade(quantity="N/A"),
    trade(transaction_ts="unknown"),
    trade(currency="JPY"),
]


def day(offset: int) -> str:
    return str(START_DATE + timedelta(days=offset))


def build_models_with_invalid_trades(spark, ledger, **closes):
    return make_models(
        spark,
        ledger_transactions_raw=[*ledger, *INVALID_TRADES],
        fx_rates_raw=[fx(day(0), FX_RATE)],
        equity_prices_raw=[equity("2024-06-01", **closes)],
    )


@pytest.fixture(scope="module")
def positions():
    """Return each client's (signed quantity, price) pairs in trade order, skewed to one client."""
    rng = random.Random(2)

    def generate_history(num_trades):
        quantities = [
            Decimal(rng.choice([-6, -3, -1, 1, 2, 7])) / 2 for _ in range(num_trades)
        ]
        return [(quantity, rng.randint(50, 150)) for quantity in quantities]

    closed_position = [(Decimal(3), 10), (Decimal(-3), 20)]
    return {
        "hot": generate_history(400),
        "closed": closed_position,
        **{f"c{n}": generate_history(n) for n in range(1, 12)},
    }


@pytest.fixture(scope="module")
def lots(spark, positions):
    """Build lots with each trade booked as two identical half-quantity rows.

    All trades share a timestamp, and each client's last trade has a null transaction ID.
    """
    ledger = [
        trade(
            client_id=client,
            transaction_id=(
                f"{trade_number:04d}" if trade_number < len(history) else None
            ),
            transaction_type="BUY" if quantity > 0 else "SELL",
            quantity=str(abs(quantity) / 2),
            price=str(price),
        )
        for client, history in positions.items()
        for trade_number, (quantity, price) in enumerate(history, start=1)
    ]
    models = build_models_with_invalid_trades(spark, ledger * 2)
    lots_df = cost_basis.lots(
        models.stg_ledger_transactions, models.sar_rates, limit=20, blocks=9
    )
    assert lots_df.select("block").distinct().count() == 10
    return lots_df


def test_fifo_pnl_matches_brute_force(positions, lots):
    expected = []
    for client, history in positions.items():
        bought, sold = [], []
        for quantity, price in history:
            (bought if quantity > 0 else sold).extend(
                [price * FX_RATE / 2] * int(abs(quantity) * 2)
            )
        matched = min(len(bought), len(sold))
        proceeds = math.fsum(sold[:matched])
        cost = math.fsum(bought[:matched])
        open_cost = math.fsum(bought[matched:]) - math.fsum(sold[matched:])
        expected.append(
            (client, Decimal(matched) / 2, proceeds, cost, proceeds - cost, open_cost)
        )
    result = cost_basis.fifo_pnl(lots).drop("ticker", "open_quantity")
    assert_same_rows(
        collect_tuples(result), expected, result.columns, DIFFERENCE_TOLERANCES
    )


def test_average_cost_matches_sequential_calculation(positions, lots):
    expected = []
    for client, history in positions.items():
        position, avg_cost = Decimal(0), None
        for quantity, price in history:
            new_position = position + quantity
            unit_cost = price * FX_RATE
            if position * quantity > 0:
                avg_cost = (
                    float(position) * avg_cost + float(quantity) * unit_cost
                ) / float(new_position)
            elif position * new_position <= 0:
                avg_cost = unit_cost if new_position else None
            position = new_position
        expected.append((client, "AAPL", 2 * len(history), position, avg_cost))
    assert_same_rows(collect_tuples(cost_basis.average_cost(lots)), expected)


def test_money_weighted_return_solves_irr_equation(spark):
    rng = random.Random(3)

    def generate_flow():
        return rng.randrange(90), rng.randint(-9, 20), rng.randint(60, 160)

    flows = {f"c{n}": [generate_flow() for _ in range(1 + n % 6)] for n in range(40)}
    flows |= {"today": [(90, 1, 100)], "windfall": [(0, 1, 1)]}
    ledger = [
        trade(day(offset), client_id=client, quantity=str(quantity), price=str(price))
        for client, trades in flows.items()
        for offset, quantity, price in trades
    ]
    models = build_models_with_invalid_trades(
        spark, [*ledger, trade(ticker="UNPRICED")], AAPL={day(90): 121.5}
    )
    closes = prices.closing_prices(models.quotes)
    returns = performance.money_weighted_returns(
        models.trades, closes, models.valuation_date
    )
    rows = returns.collect()

    def net_future_value(client, rate):
        period = max(90 - offset for offset, _, _ in flows[client])
        return sum(
            q * (p * (1 + rate) ** ((90 - n) / period) - 121.5)
            for n, q, p in flows[client]
        )

    assert {row.client_id for row in rows} == set(flows)
    for client, period, _, _, solved, rate in rows:
        assert solved == (
            period > 0
            and net_future_value(client, -0.99) * net_future_value(client, 10) < 0
        )
        assert (rate is not None) == solved
        if solved:
            assert (
                net_future_value(client, rate - 1e-9)
                * net_future_value(client, rate + 1e-9)
                < 0
            )
    assert 20 < sum(row.solved for row in rows) < len(rows)


def test_value_at_risk_treats_missing_returns_as_zero(spark):
    return_rows = [("BUSY", day(n), 0.01) for n in range(41)]
    return_rows += [("THIN", day(0), -0.5), ("THIN", day(1), 0.5)]
    returns = create_literal_df(
        spark, return_rows, "ticker STRING, full_date DATE, daily_return DOUBLE"
    )
    holding_rows = [
        ("gains", "BUSY", 300.0),
        ("thin", "THIN", 300.0),
        ("still", "OTHER", 300.0),
    ]
    holdings = create_literal_df(
        spark, holding_rows, "client_id STRING, ticker STRING, value_sar DOUBLE"
    )
    assert_same_rows(
        collect_tuples(performance.value_at_risk(holdings, returns)),
        [
            ("gains", 41, 300.0, -3.0, -3.0),
            ("thin", 41, 300.0, 0.0, 50.0),
            ("still", 41, 300.0, 0.0, 0.0),
        ],
    )


def test_tiled_watchlist_yields_each_pair_once(spark):
    series = np.random.default_rng(4).normal(size=(7, 25))
    series[6] = 0.1
    return_rows = [(f"T{i}", day(n), float(r)) for (i, n), r in np.ndenumerate(series)]
    returns = create_literal_df(
        spark, return_rows, "ticker STRING, full_date DATE, daily_return DOUBLE"
    )
    instruments = [
        {"ticker": f"T{i}", "currency": "USD", "watchlist": "w"} for i in range(8)
    ]
    result = prices.watchlist_correlations(
        returns, make_df(spark, schemas.INSTRUMENTS, instruments), 2
    )
    covariance = np.cov(series)
    correlation = np.corrcoef(series[:6])
    expected = [
        (
            "w",
            f"T{a}",
            f"T{b}",
            25,
            covariance[a, b],
            correlation[a, b] if b < 6 else None,
        )
        for b in range(7)
        for a in range(b)
    ]
    assert_same_rows(collect_tuples(result), expected)


def test_percentile_rank_error_is_within_tolerance(spark):
    count = 200_000
    trades = spark.range(count, numPartitions=7).selectExpr(
        "'A' AS ticker",
        f"if(id % 2 = 0, 1d, -1d) * (id * 7919 % {count} + 1) AS value_sar",
    )
    edge_case_rows = [("A", None), (None, 1.0), ("B", 5.0)]
    trades = trades.union(
        create_literal_df(spark, edge_case_rows, "ticker STRING, value_sar DOUBLE")
    )
    multi_trade_stats, single_trade_stats = sorted(
        collect_tuples(activity.trade_value_percentiles(trades))
    )
    assert single_trade_stats == ("B", 1, *[5.0] * 5)
    assert (multi_trade_stats[1], multi_trade_stats[2], multi_trade_stats[6]) == (
        count,
        1,
        count,
    )
    assert multi_trade_stats[3:6] == pytest.approx(
        [p * count for p in (0.5, 0.95, 0.99)], abs=count / 1000
    )


def test_active_client_estimates_are_within_five_percent(spark):
    # Each day has 3,000 clients, each trading twice, of whom 1,000 are new.
    ledger = spark.range(40 * 6000).selectExpr(
        "string(id DIV 6000 * 1000 + id % 3000) AS client_id",
        "'VOD' AS ticker",
        f"DATE '{START_DATE}' + int(id DIV 6000) AS transaction_date",
    )
    edge_case_rows = [
        ("", "XAU", day(0)),
        (None, "XAU", day(0)),
        ("a", "XAU", None),
        ("b", "XAU", day(30)),
    ]
    ledger = ledger.union(
        create_literal_df(spark, edge_case_rows, "c STRING, t STRING, d DATE")
    )
    rows = sorted(collect_tuples(activity.active_clients(ledger)))
    assert [row[2:] for row in rows[:2]] == [(1, 1, 1)] * 2 and len(rows) == 42
    for offset, (_, _, transactions, daily, monthly) in enumerate(rows[2:]):
        assert transactions == 6000
        assert (daily, monthly) == pytest.approx(
            (3000, 3000 + 1000 * min(offset, 29)), rel=0.05
        )


def test_clients_are_assigned_to_nearest_centroid(spark, data_root):
    segments_pdf = queries.client_segments(spark, str(data_root / "sf0.01")).toPandas()
    features = np.column_stack([np.log(segments_pdf.trades), segments_pdf.iloc[:, 2:5]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments_pdf.segment == n].mean(axis=0) for n in range(4)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments_pdf.segment).mean() >= 0.98


def test_distinct_client_profiles_get_distinct_segments(spark):
    overrides = [
        {},
        {"transaction_type": "SELL"},
        {"ticker": "XAU"},
        {"quantity": "1000"},
    ]
    ledger = [
        trade(client_id=f"{n}{suffix}", **overrides[n])
        for n in range(4)
        for suffix in "ab"
    ]
    profiles = segments.client_profiles(
        build_models_with_invalid_trades(spark, ledger).trades
    )
    rows = sorted(collect_tuples(segments.segment_clients(profiles)))
    assert rows[4][:5] == ("2a", 1, pytest.approx(math.log(4000)), 1.0, 1.0)
    segment_ids = [row[-1] for row in rows]
    assert segment_ids[::2] == segment_ids[1::2] and len(set(segment_ids)) == 4


def test_forecast_repeats_stable_weekly_pattern(spark):
    pattern = [5, 6, 7, 8, 9, 1, 0]
    ledger = [
        trade(day(n), ticker=ticker, quantity=str(size * pattern[n % 7]))
        for ticker, size, first_day in (("OLD", 10, 0), ("NEW", 1, 52))
        for n in range(first_day, 56)
    ]
    volumes = forecast.daily_volumes(
        build_models_with_invalid_trades(spark, ledger).trades
    )
    predictions = forecast.forecast_week(volumes).select(
        "ticker", "forecast_date", "forecast_volume_sar"
    )
    expected = [
        (ticker, START_DATE + timedelta(days=56 + n), 400.0 * size * pattern[n])
        for ticker, size in (("OLD", 10), ("NEW", 1))
        for n in range(7)
    ]
    assert_same_rows(collect_tuples(predictions), expected)


def test_forecast_ignores_future_dated_trade_and_backtest_covers_all_assets(spark):
    ledger = [*(trade(day(n)) for n in range(40)), trade(day(38), ticker="NEW")]
    future_dated_trade = trade(day(400), loaded=day(39))
    volumes = forecast.daily_volumes(
        build_models_with_invalid_trades(spark, [*ledger, future_dated_trade]).trades
    )
    predictions = forecast.forecast_week(volumes).where("ticker = 'AAPL'")
    total = predictions.agg(F.min("forecast_date"), F.sum("forecast_volume_sar"))
    assert_same_rows(
        collect_tuples(total), [(START_DATE + timedelta(days=40), 28_000.0)]
    )
    scores = forecast.backtest(volumes).select(
        "ticker", "actual_volume_sar", "forecast_volume_sar"
    )
    assert_same_rows(
        collect_tuples(scores), [("AAPL", 28_000.0, 28_000.0), ("NEW", 4000.0, 0.0)]
    )


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, data_root):
    scores = queries.traded_volume_backtest(spark, str(data_root / "sf0.1"))
    relative_rmse, bias, coverage = scores.agg(
        F.sum("rmse_sar") / F.sum("naive_rmse_sar"),
        F.sum("forecast_volume_sar") / F.sum("actual_volume_sar"),
        avg("days_in_range") / forecast.DAYS_PER_WEEK,
    ).first()
    assert relative_rmse < 0.9
    assert 0.85 < bias < 1.15
    assert coverage > 0.75


def test_injected_anomalies_score_highest_and_report_main_signal(spark):
    rng = random.Random(5)

    def generate_trade(index, quantity=None, premium=1.0, fee_rate=0.002, **overrides):
        quantity = quantity or rng.lognormvariate(4, 0.3)
        price = 100 * premium * rng.uniform(0.99, 1.01)
        fee = quantity * price * fee_rate * rng.uniform(0.9, 1.1)
        amounts = {"quantity": quantity, "price": price, "fee_amount": fee}
        defaults = {name: f"{amount:.2f}" for name, amount in amounts.items()}
        defaults |= {
            "client_id": f"c{index % 3}",
            "ticker": ("AAPL", "UNQUOTED")[index % 2],
        }
        return trade(
            day(index % 30), **{"transaction_id": "usual", **defaults, **overrides}
        )

    anomalous_trades = [
        generate_trade(0, transaction_id="size", quantity=50_000),
        generate_trade(0, transaction_id="price", premium=1.5),
        generate_trade(1, transaction_id="price", premium=1.5),
        generate_trade(0, transaction_id="fee", fee_rate=0.02),
        generate_trade(0, transaction_id="hour", transaction_ts=f"{day(0)}T08:50:00"),
        generate_trade(0, transaction_id="delay", batch_id="20240121T090000"),
    ]
    ledger = [*map(generate_trade, range(3000)), *anomalous_trades]
    models = build_models_with_invalid_trades(spark, ledger, AAPL={day(0): 100})
    scores = anomalies.score_trades(models.trades, models.quotes)
    rows = scores.orderBy(desc("anomaly_score")).collect()
    assert len(rows) == len(ledger) + len(INVALID_TRADES)
    for row in rows[: len(anomalous_trades)]:
        assert row.main_signal.endswith(row.transaction_id) and row.needs_review
    assert sum(row.needs_review for row in rows) < 0.01 * len(rows)
