"""Declared schemas of the detail tables, the marts and the run log.

Money is ``decimal(23,8)`` and exchange rates ``decimal(14,8)`` everywhere, so
sums are exact and results do not depend on summation order.  Column names keep
the bank's historical spellings (``debet``, ``reduced_cource``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)

# Account type letters are Cyrillic: U+0410 (active) and U+041F (passive).
ACTIVE = "\u0410"
PASSIVE = "\u041f"

# ISO numeric codes of the ruble: 643 (current) and 810 (pre-1998).
RUBLE_CODES = (643, 810)



def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FT_POSTING_F = _schema(
    ("oper_date", T.DateType()),
    ("credit_account_rk", T.LongType()),
    ("debet_account_rk", T.LongType()),
    ("credit_amount", MONEY),
    ("debet_amount", MONEY),
)

FT_BALANCE_F = _schema(
    ("account_rk", T.LongType()),
    ("currency_rk", T.LongType()),
    ("balance_out", MONEY),
    ("on_date", T.DateType()),
)

MD_ACCOUNT_D = _schema(
    ("account_rk", T.LongType()),
    ("account_number", T.StringType()),
    ("char_type", T.StringType()),
    ("currency_rk", T.LongType()),
    ("currency_code", T.IntegerType()),
    ("data_actual_date", T.DateType()),
    ("data_actual_end_date", T.DateType()),
)

MD_EXCHANGE_RATE_D = _schema(
    ("currency_rk", T.LongType()),
    ("reduced_cource", RATE),
    ("data_actual_date", T.DateType()),
    ("data_actual_end_date", T.DateType()),
)

MD_LEDGER_ACCOUNT_S = _schema(
    ("chapter", T.StringType()),
    ("ledger_account", T.IntegerType()),
    ("characteristic", T.StringType()),
    ("ledger_account_name", T.StringType()),
    ("start_date", T.DateType()),
)

MD_CURRENCY_D = _schema(
    ("currency_rk", T.LongType()),
    ("currency_code", T.StringType()),
    ("name", T.StringType()),
)

DM_ACCOUNT_TURNOVER_F = _schema(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("credit_amount", MONEY),
    ("credit_amount_rub", MONEY),
    ("debet_amount", MONEY),
    ("debet_amount_rub", MONEY),
)

DM_ACCOUNT_BALANCE_F = _schema(
    ("account_rk", T.LongType()),
    ("currency_rk", T.LongType()),
    ("balance_out", MONEY),
    ("on_date", T.DateType()),
    ("balance_out_rub", MONEY),
)

# Accounts left out of a backfill because they would get two rows on one day.
DM_ACCOUNT_BALANCE_QUARANTINE = _schema(
    ("account_rk", T.LongType()),
    ("first_day", T.DateType()),
    ("max_versions", T.LongType()),
    ("max_turnovers", T.LongType()),
    ("seed_rows", T.LongType()),
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
)

# Accounts that an extract could not update because it, or the table, has several open rows for them.
MD_ACCOUNT_QUARANTINE = _schema(
    ("account_rk", T.LongType()),
    ("open_versions", T.LongType()),
    ("extract_rows", T.LongType()),
)

F101_MEASURES = [
    f"{measure}_{part}"
    for measure in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for part in ("rub", "val", "total")
]

DM_F101_ROUND_F = _schema(
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
    ("chapter", T.StringType()),
    ("ledger_account", T.IntegerType()),
    ("characteristic", T.StringType()),
    *[(name, MONEY) for m in F101_MEASURES for name in (m, f"r_{m}")],
)

LOAD_LOG = _schema(
    ("id", T.LongType()),
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("stage_name", T.StringType()),
    ("start_stage", T.TimestampType()),
    ("end_stage", T.TimestampType()),
    ("description", T.StringType()),
)

# Detail tables by name, as the loaders and readers know them.
DETAIL_TABLES = {
    "ft_posting_f": FT_POSTING_F,
    "ft_balance_f": FT_BALANCE_F,
    "md_account_d": MD_ACCOUNT_D,
    "md_exchange_rate_d": MD_EXCHANGE_RATE_D,
    "md_ledger_account_s": MD_LEDGER_ACCOUNT_S,
    "md_currency_d": MD_CURRENCY_D,
}


def select_declared(df, schema: T.StructType):
    """Columns of ``df`` in the declared order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

# Sketches of the accounts that an account dealt with on a day; merged, they count different ones.
DM_COUNTERPARTY_SKETCH = T.StructType(
    [
        T.StructField("on_date", T.DateType()),
        T.StructField("account_rk", T.LongType()),
        T.StructField("counterparties", T.BinaryType()),
    ]
)

# What each batch of a posting stream moved on an account in a day.
STREAMED_TURNOVER = T.StructType(
    [
        T.StructField("on_date", T.DateType()),
        T.StructField("account_rk", T.LongType()),
        T.StructField("credit_amount", MONEY),
        T.StructField("debet_amount", MONEY),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Overdraft alerts in the order of their batches; ``status`` is raised, changed or withdrawn.
OVERDRAFT_ALERTS = T.StructType(
    [
        T.StructField("account_rk", T.LongType()),
        T.StructField("on_date", T.DateType()),
        T.StructField("currency_rk", T.LongType()),
        T.StructField("previous_balance", MONEY),
        T.StructField("balance_out", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# When a balance backfill began and its first day; later log rows of the days from there on belong to that run.
BACKFILL_STARTS = T.StructType(
    [
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("first_day", T.DateType()),
    ]
)
