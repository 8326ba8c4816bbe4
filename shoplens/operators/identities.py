"""Customer ids that belong to one person.

Two ids are linked when they share an e-mail, or a name together with a birth date. A value that many ids share says
nothing about persons (a shop's own address, a common name), so it links none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import normalize_term
from shoplens.operators.joins import lookup_join

# Most ids that one e-mail, or one name with a birth date, may link.
MOST_IDS = 10


def shared_traits(customers: DataFrame, most_ids: int = MOST_IDS) -> DataFrame:
    """``trait`` and ``customer_id``: each e-mail and each name with birth date that two to ``most_ids`` different ids share."""
    name = normalize_term("name")
    traits = F.array(
        F.concat(F.lit("email "), normalize_term("email")),
        F.concat(F.lit("person "), F.col("birth_date").cast("string"), F.lit(" "), name),
    )
    held = customers.where("customer_id is not null").select("customer_id", F.explode(traits).alias("trait")).where("trait is not null").distinct()
    linking = held.groupBy("trait").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(2, most_ids)).select("trait")
    return lookup_join(held, linking, "trait", "inner").select("trait", "customer_id")


def smallest_reachable(shared: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id``, the smallest id reached over any number of shared traits.

    In each round every id takes the smallest id known to any id that it shares a trait with, and then what that one knows,
    so long chains shrink quickly. Rounds start from checkpointed tables.
    """
    shared = shared.checkpoint()
    known = shared.select("customer_id", F.col("customer_id").alias("person_id")).distinct().checkpoint()
    while True:
        least = shared.join(known, "customer_id").groupBy("trait").agg(F.min("person_id").alias("near"))
        near = shared.join(least, "trait").groupBy("customer_id").agg(F.min("near").alias("near"))
        further = known.select(F.col("customer_id").alias("near"), F.col("person_id").alias("further"))
        found = lookup_join(near, further, "near", "inner").join(known, "customer_id")
        found = found.select("customer_id", F.col("further").alias("person_id"), (F.col("further") != F.col("person_id")).alias("moved")).checkpoint()
        known = found.drop("moved")
        if found.where("moved").isEmpty():
            return known


def customer_identities(customers: DataFrame, most_ids: int = MOST_IDS) -> DataFrame:
    """Per customer id: the smallest id of the same person, and how many ids that person has."""
    linked = smallest_reachable(shared_traits(customers, most_ids))
    sizes = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    persons = lookup_join(linked, sizes, "person_id", "inner")
    return customers.where("customer_id is not null").select("customer_id").distinct().join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("ids", F.lit(1)).cast("bigint").alias("ids")
    )
