"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import job_dir

# Words are runs of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\f\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared job folder and read it back, so that
    later jobs neither recompute it nor depend on the executors that made it."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text):
    """The words of a text column in order; none for null, empty or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: str,
                how: str = "inner", parts: int = 8) -> DataFrame:
    """Each row with the one row that ``groups`` has for its ``key``.

    A group may hold any share of all rows. Its rows are dealt over ``parts`` tasks by a hash of
    the column ``spread_by``, and its row in ``groups`` is repeated for each of them."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    every = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast(
        "array<bigint>")))
    return dealt.join(every, [key, "_part"], how).drop("_part")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed c0, c1 and so on, so that no name of an input column can
    clash with a working column or needs quoting."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def renamed(df: DataFrame, names: list[str], results: list[str] = ()) -> DataFrame:
    """:func:`numbered` columns under their old names, then the result columns, which replace input
    columns of the same name."""
    taken = {c.lower() for c in results}
    return df.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names) if c.lower() not in taken],
                     *results)


def shares(batches, rows: int = 512):
    """Arrow batches cut into short slices, so that few texts are Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def column(batch, name: str):
    """One column of an Arrow batch as a list."""
    return batch.column(batch.schema.get_field_index(name)).to_pylist()
