"""The payments behind the fraud hits of each night.

The rules report people and dates. Here the same rules keep the transactions that
made them fire, so that a hit can be checked and its money added up. All inputs
carry ``business_date``, and every night is judged on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import expired_before
from fraudmart.operators import rules
from fraudmart.operators.report import EVENT_TYPES
from fraudmart.operators.sequence import HeavyKeys

NIGHT = "business_date"
PERSON = ("passport", "fio", "phone")
PAYMENT = ("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal")


def _step(names: dict[str, str | Column], city: Column) -> Column:
    """A transaction, with the city that its rule compared. ``names`` says where its values are, if
    not in the columns named like them."""
    values = {c: names.get(c, c) for c in PAYMENT}
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(c) for c, v in values.items()],
                    city.cast("string").alias("terminal_city"))


def _earliest_steps() -> Column:
    """The ``steps`` whose last one comes first by time, id and city, NULLs last."""
    last = F.element_at("steps", -1)
    keys = [last[c] for c in ("trans_date", "trans_id", "terminal_city", "card_num", "amt")]
    return F.min_by("steps", F.struct(*[x for k in keys for x in (k.isNull(), k)])).alias("steps")


def payments_of_people(transactions: DataFrame, who: DataFrame, blacklist: DataFrame) -> DataFrame:
    """For rules 1 and 2, every payment that qualifies, as ``steps`` of one, with its payer.

    Both rules look at the same payments and owners, so these are joined once.
    """
    paid = transactions.where(F.col("oper_result") == rules.SUCCESS).select(NIGHT, *PAYMENT)
    passport, account = (F.coalesce(expired_before(c, "trans_date"), F.lit(False))
                         for c in ("passport_valid_to", "valid_to"))
    met = F.array_compact(F.array(
        F.when(F.col("blacklisted") | passport, EVENT_TYPES["invalid_passport"]),
        F.when(account, EVENT_TYPES["expired_account"])))
    return rules.listed_or(paid, who, blacklist, (NIGHT,), passport | account).select(
        NIGHT, F.explode(met).alias("event_type"), *PERSON, F.array(_step({}, F.lit(None))).alias("steps"))


def runs_of_cards(transactions: DataFrame, terminals: DataFrame,
                  heavy: HeavyKeys) -> dict[str, DataFrame]:
    """For rules 3 and 4, the ``steps`` of every pair and of every run of four that fires."""
    hops = rules.firing_hops(transactions, terminals, by=(NIGHT,), heavy=heavy,
                             carry=("trans_id", "amt", "terminal"))
    probes = rules.firing_probes(rules.maybe_probed(transactions, by=(NIGHT,), heavy=heavy),
                                 by=(NIGHT,), heavy=heavy,
                                 carry=("trans_id", "trans_date", "terminal"))
    success = {"oper_result": F.lit(rules.SUCCESS)}
    before = {c: f"prev_{c}" for c in ("trans_id", "trans_date", "amt", "terminal")}
    earlier = [{c: f"{c}_{n}" for c in ("trans_id", "trans_date", "amt", "terminal")}
               | {"oper_result": f"result_{n}"} for n in (3, 2, 1)]
    return {
        "city_hop": hops.select(NIGHT, "card_num", F.array(
            _step(before | success, F.col("prev_city")), _step(success, F.col("terminal_city"))).alias("steps")),
        "amount_probing": probes.select(NIGHT, "card_num", F.array(
            *[_step(names, F.lit(None)) for names in [*earlier, {}]]).alias("steps")),
    }


def _with_cards(people: DataFrame, cards: dict[str, DataFrame], who: DataFrame) -> DataFrame:
    """The hits of people, and those of cards with their owners."""
    for rule, rows in cards.items():
        people = people.unionByName(rows.join(who, "card_num").select(
            NIGHT, F.lit(EVENT_TYPES[rule]).alias("event_type"), *PERSON, "steps"))
    return people


def report_evidence(transactions: DataFrame, terminals: DataFrame, who: DataFrame,
                    blacklist: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Each row of the nights' reports with the transactions that made it fire.

    A bad passport or expired account shows the person's first such payment, a city hop the card's
    earliest firing payment after the one it was compared with, amount probing all four
    transactions. ``position`` counts from 1, oldest first; the last one dates the hit. The
    report is dated the day after its night.
    """
    people = payments_of_people(transactions, who, blacklist).groupBy(
        NIGHT, "event_type", *PERSON).agg(_earliest_steps())
    cards = runs_of_cards(transactions, terminals, heavy)
    cards["city_hop"] = cards["city_hop"].groupBy(NIGHT, "card_num").agg(_earliest_steps())
    hits = _with_cards(people, cards, who)
    return hits.select(
        F.date_add(NIGHT, 1).alias("report_dt"),
        F.to_date(F.element_at("steps", -1)["trans_date"]).alias("event_dt"),
        "event_type", *PERSON, F.posexplode("steps").alias("place", "step")).select(
        "report_dt", "event_dt", "event_type", *PERSON, (F.col("place") + 1).alias("position"),
        *[f"step.{c}" for c in ("trans_id", "trans_date", "card_num", "amt", "oper_result",
                                "terminal", "terminal_city")])


def involved_payments(transactions: DataFrame, terminals: DataFrame, who: DataFrame,
                      blacklist: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Every payment by which a person meets a rule on some night, not only the reported one.

    Both payments of each city hop count, and of amount probing the success that opens the run.
    """
    cards = runs_of_cards(transactions, terminals, heavy)
    cards["amount_probing"] = cards["amount_probing"].withColumn("steps", F.slice("steps", 1, 1))
    rows = _with_cards(payments_of_people(transactions, who, blacklist), cards, who)
    return rows.select(NIGHT, "event_type", *PERSON, F.explode("steps").alias("step")).select(
        NIGHT, "event_type", *PERSON, "step.trans_id", "step.trans_date", "step.amt")


def exposure(payments: DataFrame) -> DataFrame:
    """Nights, payments and money per person and fraud type, from :func:`involved_payments`.

    A transaction counts once however often it was sent or joined, with its largest amount.
    """
    key = [*PERSON, "event_type"]
    once = payments.groupBy(*key, "trans_id").agg(
        F.max("amt").alias("amt"), F.min("trans_date").alias("first"),
        F.max("trans_date").alias("last"))
    nights = payments.select(*key, NIGHT).distinct()
    return once.unionByName(nights, allowMissingColumns=True).groupBy(*key).agg(
        F.count(NIGHT).alias("nights"), F.count("trans_id").alias("payments"),
        F.sum("amt").cast("decimal(28,2)").alias("amount"),
        F.min("first").alias("first_ts"), F.max("last").alias("last_ts"))


def purchase_points(transactions: DataFrame, *hits: DataFrame) -> DataFrame:
    """Per terminal, its paying cards and how many of them were hit only after paying there.

    ``hits`` have ``card_num`` and ``event_ts``. A high ``share`` marks a terminal where card data
    may have leaked.
    """
    first_hits = hits[0].select("card_num", "event_ts")
    for more in hits[1:]:
        first_hits = first_hits.union(more.select("card_num", "event_ts"))
    first_hits = first_hits.groupBy("card_num").agg(F.min("event_ts").alias("hit_ts"))
    paid = (transactions.where((F.col("oper_result") == rules.SUCCESS)
                               & F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
            .groupBy("terminal", "card_num").agg(F.min("trans_date").alias("first_ts")))
    return (paid.join(first_hits, "card_num", "left").groupBy("terminal")
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.count_if(F.col("first_ts") < F.col("hit_ts")).alias("hit_later"))
            .withColumn("share", F.col("hit_later") / F.col("cards")))
