"""The four fraud rules, their evidence lists and the sequence views they use.

Each rule returns ``event_ts, passport, fio, phone`` (rules 3 and 4 also keep
``card_num``). Rules 1 and 2 report one row per person, so they first reduce
the successful transactions to one row per (card, day) with a partial
aggregate; that shrinks a very busy card to a handful of rows before any join
shuffles it. Rules 3 and 4 compare consecutive transactions of one card and
use the skew-safe :func:`fraudmart.operators.sequence.with_lags`. They look
terminals up in memory, and leave out cards that can't have been probed, so that
transactions are moved and sorted once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import (
    expired_before, gap_hour_field, midnight, seconds_between)
from fraudmart.operators.components import settled
from fraudmart.operators.owners import card_owners, with_blacklist_flag, with_owners
from fraudmart.operators.sequence import (
    DEFAULT_SPLIT_ROWS, MAX_BROADCAST_ROWS, HeavyKeys, Lag, with_lags)

SUCCESS = "SUCCESS"
REJECT = "REJECT"
# Rule 4's results, oldest first: the reported order, and the usual order of
# amount probing (rejections first, then the success).
PROBING_PATTERN = (SUCCESS, REJECT, REJECT, REJECT)
PROBING_SUCCESS_LAST = (REJECT, REJECT, REJECT, SUCCESS)
PROBING_MAX_SPAN = 1200
GAPS = ("hour_field", "elapsed")


def _successful(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("oper_result") == SUCCESS)


def daily_first_success(transactions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (card, day): the day's first successful time, and its first time
    after midnight (the earliest that beats a validity date of that day)."""
    day = F.to_date("trans_date")
    return (_successful(transactions)
            .groupBy(*by, "card_num", day.alias("day"))
            .agg(F.min("trans_date").alias("first_ts"),
                 F.min(F.when(F.col("trans_date") > midnight(day), F.col("trans_date")))
                 .alias("first_after_midnight")))


def _first_after(valid_to: str) -> F.Column:
    """Earliest time of a (card, day) row later than ``valid_to``'s midnight."""
    v = F.col(valid_to)
    return (F.when(F.col("day") > v, F.col("first_ts"))
            .when(F.col("day") == v, F.col("first_after_midnight")))


def _per_person(hits: DataFrame, ts: F.Column, by: tuple[str, ...]) -> DataFrame:
    return (hits.groupBy(*by, "passport", "fio", "phone").agg(F.min(ts).alias("event_ts"))
            .select(*by, "event_ts", "passport", "fio", "phone"))


def flag_listed(rows: DataFrame, blacklist: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``blacklisted``: the passport is a non-NULL entry of the blacklist (of
    the same ``by`` values); repeated entries never multiply rows."""
    if not by:
        return with_blacklist_flag(rows, blacklist)
    listed = (blacklist.where(F.col("passport_num").isNotNull())
              .select(*by, F.col("passport_num").alias("passport"))
              .distinct().withColumn("blacklisted", F.lit(True)))
    return (rows.join(listed, [*by, "passport"], "left")
            .withColumn("blacklisted", F.coalesce("blacklisted", F.lit(False))))


def listed_or(payments: DataFrame, owner_rows: DataFrame, blacklist: DataFrame,
              by: tuple[str, ...], expired: F.Column) -> DataFrame:
    """Payments with their owners, if the passport is ``blacklisted`` or something has ``expired``.

    Only owners whose passport is on the list of any of the ``by`` values are looked up in their
    own one, so most payments leave before that join moves them.
    """
    named = with_blacklist_flag(owner_rows, blacklist).withColumnRenamed("blacklisted", "_named")
    rows = with_owners(payments, named).where(F.col("_named") | expired).drop("_named")
    return flag_listed(rows, blacklist, by).where(F.col("blacklisted") | expired)


def invalid_passport(transactions: DataFrame, owner_rows: DataFrame,
                     blacklist: DataFrame, by: tuple[str, ...] = (),
                     daily: DataFrame | None = None) -> DataFrame:
    """Rule 1: a successful payment on an expired or blacklisted passport.

    The passport is expired when ``passport_valid_to`` (NULL: never) is
    before the payment time, or listed when it equals a non-NULL blacklist
    entry whatever the entry's date. One row per (passport, fio, phone), at
    the earliest qualifying time. ``by`` names columns (such as the business
    date) that split the input into independent runs of the rule; ``daily``
    may pass in :func:`daily_first_success` computed once for rules 1 and 2.
    """
    daily = daily if daily is not None else daily_first_success(transactions, by)
    expired_ts = _first_after("passport_valid_to")
    if by:
        rows = listed_or(daily, owner_rows, blacklist, by, expired_ts.isNotNull())
    else:
        rows = daily.join(with_blacklist_flag(owner_rows, blacklist), "card_num")
    ts = F.when(F.col("blacklisted"), F.col("first_ts")).otherwise(expired_ts)
    return _per_person(rows.where(F.col("blacklisted") | ts.isNotNull()), ts, by)


def expired_account(transactions: DataFrame, owner_rows: DataFrame,
                    by: tuple[str, ...] = (), daily: DataFrame | None = None) -> DataFrame:
    """Rule 2: a successful payment after the account's last valid day.

    NULL ``valid_to`` never fires. One row per (passport, fio, phone) however
    many accounts or cards are involved, at the earliest qualifying time.
    """
    daily = daily if daily is not None else daily_first_success(transactions, by)
    rows = with_owners(daily, owner_rows)
    ts = _first_after("valid_to")
    return _per_person(rows.where(ts.isNotNull()), ts, by)


def at_terminals(payments: DataFrame, listed: DataFrame, dates: list[str],
                 most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Payments with the ``terminal_city`` of each line that ``listed`` has for their ``terminal``.

    A line must also share the payment's ``dates`` column, if one is named. Terminals rarely move, so a
    city is kept once with all its dates, and payments stay where they are while they look it up.
    Only with more than ``most`` such cities are both sides moved.
    """
    if len(dates) > 1:
        return payments.join(listed, [*dates, "terminal"])
    cities = listed
    if dates:
        line = [*dates, "terminal", "terminal_city"]
        # A line that comes n times has copies 1 to n.
        copies = listed.groupBy(*line).agg(F.count(F.lit(1)).alias("n")).select(
            *line, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        cities = copies.groupBy("terminal", "terminal_city", "copy").agg(
            F.collect_set(*dates).alias("_dates")).drop("copy")
    cities = settled(cities, "terminal-cities")
    if cities.count() > most:
        return payments.join(listed, [*dates, "terminal"])
    found = payments.join(F.broadcast(cities), "terminal")
    return found.where(F.array_contains("_dates", F.col(*dates))).drop("_dates") if dates else found


def hop_pairs(transactions: DataFrame, terminals: DataFrame,
              split_rows: int = DEFAULT_SPLIT_ROWS, by: tuple[str, ...] = (),
              heavy: HeavyKeys | None = None, carry: tuple[str, ...] = (),
              listed_by: tuple[str, ...] = ()) -> DataFrame:
    """Successful transactions at known terminals, with the city and time of
    the card's previous such transaction.

    The ``carry`` columns of the transactions stay, each with its previous value in ``prev_<name>``.
    ``listed_by`` names columns (such as the business date) that a transaction and its terminal's
    line must share, though a card's sequence runs across them.
    """
    place = [*by, *listed_by, "terminal"]
    listed = terminals.select(*by, *listed_by, F.col("terminal_id").alias("terminal"), "terminal_city")
    payments = _successful(transactions).select(
        *dict.fromkeys([*place, "trans_id", "trans_date", "card_num", *carry]))
    joined = (at_terminals(payments, listed, [*dict.fromkeys(place[:-1])])
              .select(*dict.fromkeys([*by, "trans_id", "card_num", "trans_date", "terminal_city", *carry])))
    return with_lags(joined, [*by, "card_num"], "trans_date", ["trans_id", "terminal_city"],
                     [Lag("prev_city", "terminal_city"), Lag("prev_trans_date", "trans_date"),
                      *[Lag(f"prev_{c}", c) for c in carry]], split_rows, heavy)


def firing_hops(transactions: DataFrame, terminals: DataFrame, gap: str = "hour_field",
                split_rows: int = DEFAULT_SPLIT_ROWS, by: tuple[str, ...] = (),
                heavy: HeavyKeys | None = None, carry: tuple[str, ...] = (),
                listed_by: tuple[str, ...] = ()) -> DataFrame:
    """The pairs of :func:`hop_pairs` that lie in two cities and less than an hour apart."""
    if gap not in GAPS:
        raise ValueError(f"gap must be one of {GAPS}, not {gap!r}")
    pairs = hop_pairs(transactions.where(F.col("card_num").isNotNull()), terminals,
                      split_rows, by, heavy, carry, listed_by)
    close = (gap_hour_field("prev_trans_date", "trans_date") == 0 if gap == "hour_field"
             else seconds_between("prev_trans_date", "trans_date") < 3600)
    return pairs.where(F.col("prev_city").isNotNull() & F.col("terminal_city").isNotNull()
                       & (F.col("prev_city") != F.col("terminal_city")) & close)


def city_hop(transactions: DataFrame, terminals: DataFrame, owner_rows: DataFrame,
             gap: str = "hour_field", split_rows: int = DEFAULT_SPLIT_ROWS,
             by: tuple[str, ...] = (), heavy: HeavyKeys | None = None) -> DataFrame:
    """Rule 3: one card paying in two different cities within an hour.

    Each successful payment at a known terminal is compared with the card's
    previous one. ``gap='hour_field'`` fires when the gap's hour field is 0
    (59:59 and 24:30:00 fire, 1:00:00 does not); ``gap='elapsed'`` fires
    under 3,600 seconds. One row per card at its first firing payment, then
    joined to the card's owners.
    """
    first_hits = (firing_hops(transactions, terminals, gap, split_rows, by, heavy)
                  .groupBy(*by, "card_num").agg(F.min("trans_date").alias("event_ts")))
    return (with_owners(first_hits, owner_rows)
            .select(*by, "event_ts", "card_num", "passport", "fio", "phone"))


CARD_LAGS = [Lag("amt_1", "amt", 1), Lag("amt_2", "amt", 2), Lag("amt_3", "amt", 3),
             Lag("result_1", "oper_result", 1), Lag("result_2", "oper_result", 2),
             Lag("result_3", "oper_result", 3), Lag("trans_date_3", "trans_date", 3)]


def card_lags(transactions: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS,
              by: tuple[str, ...] = (), heavy: HeavyKeys | None = None,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Amounts, results and time of the previous three transactions per card.

    Rows are ordered by time (NULL last), then id; NULL cards form one card. The ``carry`` columns
    stay, with their three previous values in ``<name>_1`` to ``<name>_3``.
    """
    rows = transactions.select(*dict.fromkeys([
        *by, "trans_id", "card_num", "trans_date", "amt", "oper_result", *carry]))
    lags = dict.fromkeys([*CARD_LAGS, *[Lag(f"{c}_{n}", c, n) for c in carry for n in (1, 2, 3)]])
    return with_lags(rows, [*by, "card_num"], "trans_date", ["trans_id", "amt", "oper_result"],
                     list(lags), split_rows, heavy)


def firing_probes(transactions: DataFrame, pattern: tuple[str, str, str, str] = PROBING_PATTERN,
                  max_span: int = PROBING_MAX_SPAN, split_rows: int = DEFAULT_SPLIT_ROWS,
                  by: tuple[str, ...] = (), heavy: HeavyKeys | None = None,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`card_lags` that end four transactions with falling amounts and the
    results of ``pattern``, at most ``max_span`` seconds after the first."""
    lagged = card_lags(transactions.where(F.col("card_num").isNotNull()), split_rows, by,
                       heavy, carry)
    oldest, second, third, last = pattern
    return lagged.where(
        (F.col("result_3") == oldest) & (F.col("result_2") == second)
        & (F.col("result_1") == third) & (F.col("oper_result") == last)
        & (F.col("amt_3") > F.col("amt_2")) & (F.col("amt_2") > F.col("amt_1"))
        & (F.col("amt_1") > F.col("amt"))
        & (seconds_between("trans_date_3", "trans_date") <= max_span))


def maybe_probed(transactions: DataFrame, pattern: tuple[str, str, str, str] = PROBING_PATTERN,
                 max_span: int = PROBING_MAX_SPAN, split_rows: int = DEFAULT_SPLIT_ROWS,
                 by: tuple[str, ...] = (), heavy: HeavyKeys | None = None,
                 most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """All transactions of the cards for which :func:`firing_probes` may find something.

    The commonest result of ``pattern`` is looked at alone. Its rows in a firing run also follow one
    another among the card's rows with that result, with falling amounts and within ``max_span``.
    Rejections are rare, so few rows are sorted to find these cards. With more than ``most`` of them,
    all transactions stay.
    """
    result, times = Counter(pattern).most_common(1)[0]
    if times == 1:
        return transactions
    keys = [*by, "card_num"]
    alike = transactions.where((F.col("oper_result") == result) & F.col("card_num").isNotNull()).select(
        *keys, "trans_id", "trans_date", "amt")
    amounts = ["amt", *[f"amt_{n}" for n in range(1, times)]]
    runs = with_lags(alike, keys, "trans_date", ["trans_id", "amt"],
                     [*[Lag(name, "amt", n) for n, name in enumerate(amounts) if n],
                      Lag("first_date", "trans_date", times - 1)], split_rows, heavy)
    for later, earlier in zip(amounts, amounts[1:]):
        runs = runs.where(F.col(earlier) > F.col(later))
    found = settled(runs.where(seconds_between("first_date", "trans_date") <= max_span).select(
        *[F.col(k).alias(f"_{k}") for k in keys]).distinct(), "probed-cards")
    if found.count() > most:
        return transactions
    return transactions.join(
        F.broadcast(found), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


def amount_probing(transactions: DataFrame, owner_rows: DataFrame,
                   pattern: tuple[str, str, str, str] = PROBING_PATTERN,
                   max_span: int = PROBING_MAX_SPAN,
                   split_rows: int = DEFAULT_SPLIT_ROWS,
                   by: tuple[str, ...] = (), heavy: HeavyKeys | None = None) -> DataFrame:
    """Rule 4: four consecutive transactions of a card with falling amounts.

    Oldest first, the four results must equal ``pattern``, each amount must be
    strictly below the one before, and the fourth must come at most
    ``max_span`` seconds after the first. Every firing fourth transaction is a
    row (overlapping runs each fire), joined to the card's owners.
    """
    rows = maybe_probed(transactions, pattern, max_span, split_rows, by, heavy)
    found = (firing_probes(rows, pattern, max_span, split_rows, by, heavy)
             .select(*by, F.col("trans_date").alias("event_ts"), "card_num"))
    return (with_owners(found, owner_rows)
            .select(*by, "event_ts", "card_num", "passport", "fio", "phone"))


def blacklisted_payments(transactions: DataFrame, owner_rows: DataFrame,
                         blacklist: DataFrame) -> DataFrame:
    """Each successful payment whose owner's passport is blacklisted, with the
    passport's earliest listing date (NULL when no entry has a date)."""
    first_listed = (blacklist.where(F.col("passport_num").isNotNull())
                    .groupBy(F.col("passport_num").alias("passport"))
                    .agg(F.min("entry_dt").alias("first_listed")))
    listed_owners = (owner_rows.join(first_listed, "passport")
                     .select("card_num", "passport", "first_listed"))
    return (_successful(transactions).select("trans_id", "trans_date", "card_num")
            .join(listed_owners, "card_num")
            .select("trans_id", "trans_date", "card_num", "passport", "first_listed"))


def expired_account_payments(transactions: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Each successful payment made after its account's last valid day."""
    return (card_owners(_successful(transactions), owner_rows)
            .where(expired_before("valid_to", "trans_date"))
            .select("trans_id", "trans_date", "card_num", "account_num", "valid_to", "passport"))


def expired_passport_payments(transactions: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Each successful payment made after the owner's passport expired."""
    return (card_owners(_successful(transactions), owner_rows)
            .where(expired_before("passport_valid_to", "trans_date"))
            .select("trans_id", "trans_date", "card_num", "passport", "passport_valid_to"))
