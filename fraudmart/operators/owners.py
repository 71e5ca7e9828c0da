"""The chain from a card to the person who owns it.

Every rule joins card -> account -> client with inner, exact-text joins:
rows without a match drop out, and a key held by several dimension rows
multiplies the joined rows. The three dimensions are joined to one another
first, so the large transaction side is shuffled once, against a table the
size of the card dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import full_name

OWNER_COLUMNS = ("card_num", "account_num", "valid_to", "client_id", "passport", "fio",
                 "phone", "passport_valid_to")
# From when, and until before when, a row of a changing table is the one to go by.
KNOWN = ("known_from", "known_until")


def owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per (card row, account row, client row) that chain together.

    Rows with ``known_from`` and ``known_until`` chain on the dates that they have in common.
    """
    dated = [c for c in KNOWN if c in cards.columns]
    join = at_the_same_time if dated else DataFrame.join
    accounts = accounts.select("account_num", "valid_to", F.col("client").alias("client_id"), *dated)
    clients = clients.select(
        "client_id", F.col("passport_num").alias("passport"),
        full_name().alias("fio"), "phone", "passport_valid_to", *dated)
    held = join(cards.select("card_num", "account_num", *dated), accounts, "account_num")
    return join(held, clients, "client_id").select(*OWNER_COLUMNS, *dated)


def at_the_same_time(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of both that share the key at the same time, with the dates that they have in common."""
    b = b.withColumnsRenamed({"known_from": "_from", "known_until": "_until"})
    both = a.join(b, key).withColumns({
        "known_from": F.greatest("known_from", "_from"), "known_until": F.least("known_until", "_until")})
    return both.where("known_from < known_until").drop("_from", "_until")


def with_owners(hits: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Rows joined to the owners of their card; to those of their ``business_date``, if owners change."""
    joined = hits.join(owner_rows, "card_num")
    if KNOWN[0] not in owner_rows.columns:
        return joined
    return joined.where("business_date >= known_from and business_date < known_until").drop(*KNOWN)


def card_owners(transactions: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Each transaction joined to its owners (inner; unmatched cards drop)."""
    return (transactions.select("trans_id", "trans_date", "card_num", "amt", "oper_result")
            .join(owner_rows, "card_num")
            .select("trans_id", "trans_date", "card_num", "amt", "oper_result",
                    "account_num", "valid_to", "client_id", "passport", "fio", "phone",
                    "passport_valid_to"))


def with_blacklist_flag(owner_rows: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Owners with ``blacklisted``: the passport is a non-NULL blacklist entry.

    Repeated blacklist lines do not multiply rows (an existence join).
    """
    listed = blacklist.select("passport_num").where(F.col("passport_num").isNotNull())
    return owner_rows.withColumn(
        "blacklisted", F.coalesce(F.col("passport").isin(listed), F.lit(False)))


def orphans(transactions: DataFrame, cards: DataFrame, accounts: DataFrame,
            clients: DataFrame) -> DataFrame:
    """Transactions that reach no owner, with the first missing link.

    ``card`` when no card row has the card number, ``account`` when none of
    the card's rows points at a known account, else ``client``. Each task holds its cards in
    memory, and transactions pass by without being sorted.
    """
    client_keys = clients.select(F.col("client_id").alias("client")).distinct()
    account_links = (accounts.select("account_num", "client")
                     .join(client_keys.withColumn("_client_found", F.lit(True)), "client", "left")
                     .groupBy("account_num")
                     .agg(F.max(F.coalesce("_client_found", F.lit(False))).alias("_owned")))
    card_status = (cards.select("card_num", "account_num")
                   .join(account_links, "account_num", "left")
                   .groupBy("card_num")
                   .agg(F.max(F.col("_owned").isNotNull()).alias("_account_found"),
                        F.max(F.coalesce("_owned", F.lit(False))).alias("_owned")))
    missing = (F.when(F.col("_account_found").isNull(), F.lit("card"))
               .when(~F.col("_account_found"), F.lit("account"))
               .when(~F.col("_owned"), F.lit("client")))
    return (transactions.select("trans_id", "business_date", "card_num")
            .join(card_status.hint("shuffle_hash"), "card_num", "left")
            .withColumn("missing", missing)
            .where(F.col("missing").isNotNull())
            .select("trans_id", "business_date", "card_num", "missing"))
