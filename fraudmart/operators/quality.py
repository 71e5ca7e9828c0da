"""Data-quality views over the raw drops, the staging and the dimensions.

They expose what the load keeps silently: repeated dimension keys that
multiply joined rows, resent transactions, late arrivals, transactions at
terminals missing from the day's list, and day-over-day terminal changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions.columns import drop_date
from fraudmart.operators import staging
from fraudmart.operators.dimensions import DIMENSION_KEYS


def duplicate_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one row of a dimension; NULL keys left out.

    ``rows`` counts the rows with the key and ``versions`` the distinct full
    rows among them. Exact copies are first folded by a partial aggregate, so
    a key repeated many times never gathers its raw rows in one task.
    """
    parts = []
    for table, df in dimensions.items():
        key = DIMENSION_KEYS[table]
        versions = (df.where(F.col(key).isNotNull())
                    .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
        parts.append(versions.groupBy(key)
                     .agg(F.sum("_copies").cast("long").alias("rows"),
                          F.count(F.lit(1)).cast("long").alias("versions"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(table).alias("table_name"),
                             F.col(key).cast("string").alias("key_value"), "rows", "versions"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_transactions(txn_drops: DataFrame) -> DataFrame:
    """Transaction ids on more than one raw row, with the drops they span.

    Nearly every id is new, so a task that reads the lines would only fill its memory with groups of
    one. The lines are dealt out by id first, and the date is read from the files of repeated ids only.
    """
    return (txn_drops.select("transaction_id", "drop_file").repartition("transaction_id")
            .groupBy("transaction_id", "drop_file").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("transaction_id")
            .agg(F.sum("lines").alias("occurrences"),
                 F.count("drop_file").alias("drops"),
                 F.collect_list("drop_file").alias("files"))
            .where(F.col("occurrences") > 1)
            .withColumn("days", F.transform("files", drop_date))
            .select("transaction_id", "occurrences", "drops", F.array_min("days").alias("first_drop"),
                    F.array_max("days").alias("last_drop")))


def late_transactions(staged: DataFrame) -> DataFrame:
    """Staged transactions that happened before the date of their drop."""
    day = F.to_date("trans_date")
    return (staged.where(F.col("trans_date").isNotNull() & (day < F.col("business_date")))
            .select("trans_id", "trans_date", "business_date",
                    F.datediff("business_date", day).cast("int").alias("days_late")))


def unknown_terminal_transactions(staged: DataFrame, staged_terminals: DataFrame) -> DataFrame:
    """Successful transactions whose terminal is missing from the terminal
    list of their own business date (a NULL terminal matches nothing)."""
    listed = (staged_terminals.where(F.col("terminal_id").isNotNull())
              .select(F.col("terminal_id").alias("terminal"), "business_date"))
    return (staged.where(F.col("oper_result") == "SUCCESS")
            .join(listed, ["terminal", "business_date"], "left_anti")
            .select("trans_id", "business_date", "card_num", "terminal"))


def terminal_drop_changes(terminal_drops: DataFrame) -> DataFrame:
    """Terminals added, removed or moved between consecutive daily drops.

    Every line of a drop counts, valid or not. ``moved`` means the set of
    cities listed for the id changed (exact text, NULL counting as a value);
    the city columns show the id's city on each day when it has exactly one.
    """
    per_day = (terminal_drops.where(F.col("terminal_id").isNotNull())
               .select("terminal_id", "terminal_city",
                       drop_date("drop_file").alias("business_date"))
               .groupBy("business_date", "terminal_id")
               .agg(F.array_sort(F.collect_set(F.struct("terminal_city"))).alias("cities")))
    single = F.when(F.size("cities") == 1, F.col("cities")[0]["terminal_city"])
    days = per_day.select("business_date").distinct()
    today = per_day.select("business_date", "terminal_id",
                           F.col("cities").alias("cities_after"),
                           single.alias("city_after"))
    # Yesterday's lines, moved forward one day; only days whose previous day
    # also has a drop are compared.
    yesterday = (per_day.select(F.date_add("business_date", 1).alias("business_date"),
                                "terminal_id", F.col("cities").alias("cities_before"),
                                single.alias("city_before"))
                 .join(days, "business_date", "left_semi"))
    compared = today.join(days.select(F.date_add("business_date", 1).alias("business_date")),
                          "business_date", "left_semi")
    both = compared.join(yesterday, ["business_date", "terminal_id"], "full_outer")
    change = (F.when(F.col("cities_before").isNull(), F.lit("added"))
              .when(F.col("cities_after").isNull(), F.lit("removed"))
              .when(F.col("cities_before") != F.col("cities_after"), F.lit("moved")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("business_date", "terminal_id", "change", "city_before", "city_after"))


def quarantine_summary(inputs: dict[str, DataFrame]) -> DataFrame:
    """Rows set aside per input table, business date and reason.

    Drops carry their business date; source extracts are read whole, so
    their rows have none.
    """
    parts = [
        staging.quarantine_transactions(inputs["txn_drops"])
        .select(F.lit("txn_drops").alias("table_name"), "business_date", "reason"),
        staging.terminal_rejects(inputs["terminal_drops"])
        .select(F.lit("terminal_drops").alias("table_name"), "business_date",
                F.lit("length").alias("reason")),
        staging.blacklist_rejects(inputs["blacklist_drops"])
        .select(F.lit("blacklist_drops").alias("table_name"), "business_date",
                F.lit("length").alias("reason")),
    ]
    for table, rejects in (("src_clients", staging.client_rejects),
                           ("src_accounts", staging.account_rejects),
                           ("src_cards", staging.card_rejects)):
        parts.append(rejects(inputs[table]).select(
            F.lit(table).alias("table_name"), F.lit(None).cast("date").alias("business_date"),
            F.lit("length").alias("reason")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return (rows.groupBy("table_name", "business_date", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def busy_cards(staged: DataFrame, min_percent: int = 1) -> DataFrame:
    """Cards holding at least ``min_percent`` percent of a business date's
    transactions: the cards that make one window task heavy."""
    per_card = (staged.where(F.col("card_num").isNotNull())
                .groupBy("business_date", "card_num")
                .agg(F.count(F.lit(1)).alias("transactions")))
    per_day = staged.groupBy("business_date").agg(F.count(F.lit(1)).alias("day_total"))
    return (per_card.join(per_day, "business_date")
            .where(F.col("transactions") * 100 >= F.col("day_total") * min_percent)
            .select("business_date", "card_num", "transactions", "day_total"))


def terminal_city_history(terminal_drops: DataFrame) -> DataFrame:
    """Each terminal's cities per business date, those before, and whether it moved.

    ``previous_cities`` are those of the latest earlier date on which the terminal had any.
    """
    days = terminal_drops.groupBy("terminal_id", drop_date("drop_file").alias("business_date")).agg(
        F.array_sort(F.collect_set("terminal_city")).alias("cities"))
    earlier = Window.partitionBy("terminal_id").orderBy("business_date").rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.size("cities") > 0
    return days.withColumn(
        "previous_cities", F.last(F.when(known, F.col("cities")), ignorenulls=True).over(earlier)
    ).withColumn("moved", known & F.coalesce(F.col("cities") != F.col("previous_cities"),
                                             F.lit(False)))
