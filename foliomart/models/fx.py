"""Exchange rates for converting to the reporting currency."""

from pyspark.sql import DataFrame

from foliomart.domain import BRIDGE_CURRENCY, QUOTE_CURRENCY, REPORTING_CURRENCY
from foliomart.operators.joins import asof_join

# Each quote yields up to three candidate "units per USD" rates, listed in order of preference.
_RATES_TO_SAR_SQL = """
    FROM {staged}
    |> WHERE exchange_rate > 0
    |> EXTEND double(exchange_rate) AS rate,
        base_currency = {bridge} AND target_currency = {usd} AS is_bridge
    |> EXTEND max(if(is_bridge, rate, NULL)) OVER (PARTITION BY rate_date) AS bridge_rate
    |> SELECT rate_date, inline(array(
        (1 AS preference, target_currency AS code,
            if(base_currency = {usd}, rate, NULL) AS per_usd),
        (2 AS preference, base_currency AS code,
            if(is_bridge, 1 / rate, NULL) AS per_usd),
        (3 AS preference, target_currency AS code,
            if(base_currency = {bridge}, rate / bridge_rate, NULL) AS per_usd)))
    |> WHERE per_usd IS NOT NULL
    |> AGGREGATE min_by(per_usd, preference) AS per_usd GROUP BY rate_date, code
    |> SELECT rate_date, code AS currency_code,
        max(if(code = {sar}, per_usd, NULL)) OVER (PARTITION BY rate_date) / per_usd AS rate_to_sar
    |> WHERE rate_to_sar IS NOT NULL"""


def rates_to_sar(staged_rates: DataFrame) -> DataFrame:
    """Compute SAR per unit of each currency for every date on which both are quoted.

    The feed's base currency is USD on some days and EUR on others. Rates are first normalized to
    units per USD, using a USD-based quote if available and otherwise that day's EUR/USD quote.
    """
    return staged_rates.sparkSession.sql(
        _RATES_TO_SAR_SQL,
        staged=staged_rates,
        usd=QUOTE_CURRENCY,
        bridge=BRIDGE_CURRENCY,
        sar=REPORTING_CURRENCY,
    )


def with_sar_rate(
    df: DataFrame, rates: DataFrame, date_col: str, by_key: bool = False
) -> DataFrame:
    """Add the latest ``exchange_rate`` on or before ``date_col`` and its ``fx_rate_date``.

    The join key is ``currency_code``, or ``currency_key`` if ``by_key`` is set.
    """
    rate_history = rates.selectExpr(
        "md5(currency_code) AS currency_key" if by_key else "currency_code",
        "rate_to_sar AS exchange_rate",
        "rate_date AS fx_rate_date",
    )
    return asof_join(
        df, rate_history, rate_history.columns[:1], date_col, since="fx_rate_date"
    )
