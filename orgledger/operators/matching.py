"""Matching lists of team ids against the team directory.

Documents and activities name their owning teams in an ``array<string>``.  Two rules
are offered:

* ``exact``: each distinct element equal to a directory id matches that team.
* ``substring``: the list is joined with ``', '`` and a directory row matches when the
  text is ``LIKE '%' || team_id || '%'`` (case-sensitive, ``_`` and ``%`` in ids act as
  wildcards).  This containment rule treats the list as text, as consumers comparing
  lists by pattern expect.

Both keep every input row: a row whose list matches nothing yields one row with NULL
team columns.  Neither uses a nested-loop join for ordinary ids: the substring rule looks
for each id only in texts that hold its rarest gram (a few consecutive characters), and
confirms these with ``LIKE``.  Each distinct text is searched once, however many rows have it.
Only ids made entirely of wildcards, which match nearly every text, take a theta join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in a gram; ids without so many between wildcards have shorter ones.
GRAM = 8
#: How many characters of text one task takes apart.
CHARS_PER_TASK = 1_000_000
LIKE_ESCAPE = "\u0000"  # no escape character in practice: backslashes in ids stay literal


def _with_placeholders(rows: DataFrame, matched: DataFrame, group: list[str], directory: DataFrame) -> DataFrame:
    """Matched rows, plus one row with NULL directory columns per input row whose group
    matched nothing.

    Every row of a group shares the same id list (the list is part of the group key), so
    copies of one input row have identical match results.  The groups that matched are
    de-duplicated (copies collapse map-side) and anti-joined back, so even a very hot
    group never has to be gathered in one task.
    """
    hit_groups = matched.select(*[F.col(c).alias(f"_hit{i}") for i, c in enumerate(group)]).distinct()
    same_group = [rows[c].eqNullSafe(hit_groups[f"_hit{i}"]) for i, c in enumerate(group)]
    unmatched = rows.join(hit_groups, same_group, "left_anti")
    nulls = [F.lit(None).cast(directory.schema[c].dataType).alias(c) for c in directory.columns]
    return matched.unionByName(unmatched.select(*rows.columns, *nulls))


def match_id_list(
    df: DataFrame,
    ids: str,
    row_key: list[str],
    directory: DataFrame,
    dir_key: str = "team_id",
    mode: str = "exact",
) -> DataFrame:
    """Rows of ``df`` times the directory rows matched by their id list.

    ``row_key`` names columns that, with the list itself, group copies of a row (for
    example ``doc_id``).  Unmatched rows keep NULL directory columns.
    """
    if mode == "exact":
        return _match_exact(df, ids, row_key, directory, dir_key)
    if mode == "substring":
        return _match_substring(df, ids, directory, dir_key)
    raise ValueError(f"unknown match mode {mode!r}")


def _match_exact(df, ids, row_key, directory, dir_key):
    elems = df.select("*", F.explode(F.array_distinct(F.col(ids))).alias("_elem"))
    matched = elems.join(directory, F.col("_elem") == directory[dir_key], "inner").drop("_elem")
    return _with_placeholders(df, matched, [*row_key, ids], directory)


def _grams(text: Column, n: Column | int) -> Column:
    """All runs of ``n`` characters of ``text``, each once (none if the text is shorter)."""
    n = F.lit(n) if isinstance(n, int) else n
    last = F.length(text) - n + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substr(text, i, n)))).otherwise(F.array().cast("array<string>"))


def texts_holding_ids(texts: DataFrame, id_values: DataFrame) -> DataFrame:
    """All pairs of a ``text`` and an ``id`` that are ``text LIKE '%' || id || '%'``.

    Both inputs have one column of distinct values.  An id can only match texts that hold all of
    its grams, so the one that the fewest texts hold tells where to look; ids that differ in a few
    characters are told apart by these.

    A text has about as many grams as characters, so tasks get texts of a bounded total length, and
    only hashes of grams and texts are moved.  Spark takes the grams to be as small as the texts
    they come from; the merge joins keep it from collecting them on the driver for a broadcast.
    """
    confirm = F.like("text", F.concat(F.lit("%"), F.col("id"), F.lit("%")), F.lit(LIKE_ESCAPE))
    literal = F.split("id", "[_%]")
    sized = id_values.where(F.col("id").isNotNull()).select("id", literal.alias("parts"), F.least(F.array_max(F.transform(literal, F.length)), F.lit(GRAM)).alias("n"))
    lengths = [r[0] for r in sized.select("n").distinct().collect()]  # at most GRAM + 1 values
    chars = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    dealt = texts.repartition(1 + chars * len(lengths) // CHARS_PER_TASK, "text")

    def hashed(grams: Column) -> Column:
        return F.explode(F.transform(grams, lambda g: F.xxhash64(g))).alias("gram")

    of_ids = sized.where("n > 0").select("id", hashed(F.array_distinct(F.flatten(F.transform("parts", lambda p: _grams(p, F.col("n")))))))
    of_texts = dealt.select(F.xxhash64("text").alias("place"), hashed(F.flatten(F.array(*[_grams(F.col("text"), n) for n in lengths if n > 0], F.array().cast("array<string>")))))
    counts = of_texts.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    rarest = of_ids.join(counts.hint("merge"), "gram", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")).alias("rarest"))
    places = of_texts.hint("merge").join(rarest.where("rarest.texts > 0").select("id", "rarest.gram"), "gram").select("place", "id")
    found = places.join(texts.withColumn("place", F.xxhash64("text")).hint("merge"), "place").where(confirm).select("text", "id").distinct()
    # Ids made only of wildcards match almost every text, so their output is the product itself.
    return found.unionByName(texts.join(sized.where("n = 0").select("id"), confirm)) if 0 in lengths else found


def _match_substring(df, ids, directory, dir_key):
    rows = df.withColumn("_text", F.array_join(F.col(ids), ", "))
    texts = rows.select(F.col("_text").alias("text")).where(F.col("text").isNotNull()).distinct()
    found = texts_holding_ids(texts, directory.select(F.col(dir_key).alias("id")).distinct())
    teams = found.join(directory, found["id"] == directory[dir_key]).select("text", *directory.columns)
    return rows.join(teams, rows["_text"] == teams["text"], "left").drop("_text", "text")


def explode_ids_outer(df: DataFrame, ids: str, directory: DataFrame, dir_key: str = "team_id") -> DataFrame:
    """One row per list element with ``pos`` and the element as ``team_id``, joined to the
    directory by exact id; NULL or empty lists give one row with NULL ``pos``.
    Unknown ids and repeats are kept."""
    elems = df.select("*", F.posexplode_outer(F.col(ids)).alias("pos", "_elem"))
    dim = directory.withColumnRenamed(dir_key, "_dir_key")
    joined = elems.join(dim, F.col("_elem") == F.col("_dir_key"), "left")
    return joined.drop("_dir_key").withColumnRenamed("_elem", dir_key)


def team_names_by_list(df: DataFrame, key: str, ids: str, directory: DataFrame, dir_key: str = "team_id") -> DataFrame:
    """(``key``, team columns of the directory) for each distinct exact match of the list."""
    elems = df.select(key, F.explode(F.array_distinct(F.col(ids))).alias("_elem")).distinct()
    return elems.join(directory, F.col("_elem") == directory[dir_key], "inner").drop("_elem")
