"""Customers who were entered more than once, with typing errors.

Entries are compared only inside blocks. A typing error changes one place of a
text, so either its first or its last characters stay; an entry therefore goes to
one block for each end of its e-mail name together with each end of its postal
code. Blocks that are still large are divided by the ends of further attributes,
so no common name leads to a long comparison. Entries that agree in their e-mail
and in all other attributes but one are linked, and linked entries are one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.operators.components import connected_components
from petmart.sinks.tables import ensure_checkpoint_dir

TEXTS = ["email", "zip_code", "pet_name", "fname", "lname", "pet_breed", "country", "pet_type", "pet_cat"]
DIVIDE_BY = ["zip_code", "pet_name", "fname", "lname", "pet_breed"]
LARGE_BLOCK = 200
MOST_EDITS = 2  # two neighbours that change places are two edits
MOST_DIFFERENT = 1  # attributes besides the e-mail


def _ends(text: Column, size: int) -> Column:
    plain = F.lower(F.coalesce(text, F.lit("")))
    return F.array(F.concat(F.lit("^"), F.substring(plain, 1, size)), F.concat(F.right(plain, F.lit(size)), F.lit("$")))


def blocks(entries: DataFrame, large: int = LARGE_BLOCK) -> DataFrame:
    """``entries`` once for each block they belong to, with its number as ``block``.

    Only blocks that no attribute divides any further can have more than ``large`` entries.
    """
    rest = entries.withColumn("block", F.explode(_ends(F.substring_index("email", "@", 1), 4)))
    done = None
    for column in DIVIDE_BY:
        divided = rest.withColumn("part", F.explode(_ends(F.col(column), 2))).withColumn("block", F.xxhash64("block", "part")).drop("part")
        sizes = divided.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")  # nobody to compare with otherwise
        sized = divided.join(sizes, "block").checkpoint()
        small, rest = sized.where(F.col("size") <= large).drop("size"), sized.where(F.col("size") > large).drop("size")
        done = small if done is None else done.unionByName(small)
        if rest.isEmpty():
            return done
    return done.unionByName(rest)


def _alike(column: str) -> Column:
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    near = F.abs(a - b) <= 1 if column == "age" else F.levenshtein(F.lower(a), F.lower(b), MOST_EDITS) >= 0
    return F.coalesce(near, a.isNull() & b.isNull())


def same_person() -> Column:
    """Whether the entries ``a`` and ``b`` of a join are judged to be one person."""
    different = sum(((~_alike(c)).cast("int") for c in [*TEXTS[1:], "age"]), F.lit(0))
    return _alike("email") & (different <= MOST_DIFFERENT)


def match_persons(entries: DataFrame) -> DataFrame:
    """``entries`` with ``person_id``, equal for entries judged to be one person.

    Only the attributes of TEXTS and the age count, so neither keys nor the order of
    rows change the result, and entries with equal attributes are always one person.
    An entry without an e-mail is compared with others that have none.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    attributes = F.xxhash64(*[c for name in [*TEXTS, "age"] for c in (F.col(name).isNull(), F.col(name))])
    known = entries.withColumn("_entry", attributes)
    found = blocks(known.select("_entry", *TEXTS, "age").dropDuplicates(["_entry"]).withColumn("email", F.coalesce("email", F.lit(""))))
    links = (found.alias("a").join(found.alias("b"), "block").where((F.col("a._entry") < F.col("b._entry")) & same_person())
             .select(F.col("a._entry").alias("one"), F.col("b._entry").alias("other")))
    roots = connected_components(links, "one", "other")
    return (known.join(roots, F.col("_entry") == F.col("node"), "left")
            .withColumn("person_id", F.coalesce("root", "_entry")).drop("_entry", "node", "root"))
