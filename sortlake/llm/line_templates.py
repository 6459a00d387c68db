"""Drop lines that follow a template other documents use too.

Licence notes, bylines and navigation lines repeat across documents with
small changes: a name, a date, a number. As in log parsing, a tree of fixed
depth sorts lines by their number of words and their first words; words with
a digit are variable from the start. A leaf's first line is its template.
Lines that agree with it in half of their parts or more belong to it, and
where they differ it has variable fields; the first of the others is the next
template, until every line has one. Lines agree if they share a choice of half
of their parts, so all templates are found by grouping, many in each round.
A template in several documents keeps its lines in the first of them only.
A line that repeats another word for word needs no template: it stays in the
first document that holds it, even if there are only two.

All steps are DataFrame operations. A line is at most eight hashes of its
parts, so no text is shuffled to compare lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.storage import stored

#: A template with variable fields in fewer documents is no boilerplate.
MIN_DOCUMENTS = 3
#: Shorter lines say too little to be a template; they go only as exact copies.
MIN_WORDS = 3
LEADING_WORDS = 3
PARTS = 8
MIN_AGREEMENT = 0.5

#: How many of a line's parts lie within its leading words.
_SAME_PARTS = f"int(ceil({LEADING_WORDS + 1} * size(parts) / n) - 1)"
_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _lines(texts: DataFrame) -> DataFrame:
    """``doc_id, version, line, n, leaf, wording, parts`` for each line of n words; ``wording`` is a hash of all of them."""
    parted = lambda text: F.array_remove(F.split(text, _SPACE), "")
    masked = F.when(F.col("raw").rlike("[0-9]"), F.regexp_replace("raw", _WITH_DIGIT, "<*>")).otherwise(F.col("raw"))
    # Written out for each part, as Spark compiles no functions over arrays.
    border = lambda i: f"int({i} * n div least({PARTS}, n))"
    parts = ", ".join(f"hash(slice(words, {border(i)} + 1, {border(i + 1)} - {border(i)}))" for i in range(PARTS))
    return (texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
            .where(F.col("raw").rlike(_WORD))
            .withColumn("words", parted(masked)).withColumn("n", F.size("words"))
            .select("doc_id", "version", "line", "n", F.xxhash64("n", F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
                    F.when(F.col("raw").rlike("[0-9]"), F.xxhash64(parted(F.col("raw")))).otherwise(F.xxhash64("words"))
                    .alias("wording"),
                    F.expr(f"slice(array({parts}), 1, least({PARTS}, n))").alias("parts")))


def _halves() -> Column:
    """Hashes of all choices of half of a line's parts.

    The parts within the leading words are the same in the whole leaf, so every choice has them.
    """
    return F.expr(f"""
        transform(
            filter(sequence(0, shiftleft(1, size(parts)) - 1), bits ->
                bit_count(bits) = greatest(ceil(size(parts) * {MIN_AGREEMENT}), {_SAME_PARTS})
                AND bits & (shiftleft(1, {_SAME_PARTS}) - 1) = shiftleft(1, {_SAME_PARTS}) - 1),
            bits -> xxhash64(bits, filter(parts, (part, place) -> shiftright(bits, place) & 1 = 1)))""")


def line_templates(lines: DataFrame) -> DataFrame:
    """``leaf, parts, template``: the first line of the template that lines as :func:`_lines` makes them follow."""
    forms = stored(lines.groupBy("leaf", "n", "parts").agg(F.min(F.struct("doc_id", "version", "line")).alias("form"))
                   .withColumn("halves", _halves()), "forms")
    halves = forms.select("leaf", "form", F.explode("halves").alias("half"))
    shared = halves.groupBy("leaf", "half").agg(F.count("*").alias("forms")).where("forms > 1").drop("forms")
    halves = stored(halves.join(shared, ["leaf", "half"]), "halves")

    # A form that agrees with no earlier one is a template; forms that agree with it are none, and the rest go on.
    firsts, left = [], halves
    while not left.isEmpty():
        lowest = left.groupBy("leaf", "half").agg(F.min("form").alias("low"))
        first = stored(left.join(lowest, ["leaf", "half"]).groupBy("form").agg(F.min("low").alias("low"))
                       .where("low = form").select("form"), "templates")
        firsts.append(first)
        taken = left.join(left.join(first, "form").select("leaf", "half"), ["leaf", "half"]).select("form").distinct()
        left = stored(left.join(taken, "form", "left_anti"), "halves")
    if not firsts:
        return forms.select("leaf", "parts", F.col("form").alias("template"))
    of_half = halves.join(reduce(DataFrame.union, firsts), "form").select("leaf", "half", F.col("form").alias("template"))
    found = halves.join(of_half, ["leaf", "half"]).groupBy("form").agg(F.min("template").alias("template"))
    return forms.join(found, "form", "left").select("leaf", "parts", F.coalesce("template", "form").alias("template"))


def drop_template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text, dropped_lines`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    A line goes if a document with a smaller id has a line of the same words,
    or if its template is in ``min_documents`` documents or more and one of
    them has a smaller id. Rows with the same id count as one document. Null
    texts stay null; rows without an id stay as they are.
    """
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .withColumn("version", F.xxhash64("text")))
    lines = stored(_lines(texts), "lines")
    long_enough = lines.where(F.col("n") >= MIN_WORDS)
    enough = (long_enough.groupBy("leaf", "doc_id").agg(F.lit(1).alias("one")).groupBy("leaf").agg(F.count("*").alias("documents"))
              .where(F.col("documents") >= min_documents).select("leaf"))
    open_lines = stored(long_enough.join(enough, "leaf"), "open-lines")
    used = stored(open_lines.join(line_templates(open_lines), ["leaf", "parts"])
                  .select("doc_id", "version", "line", "template"), "line-templates")
    common = (used.groupBy("template", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("template").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
              .where(F.col("documents") >= min_documents))
    copied = (lines.groupBy("leaf", "wording").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
              .where("keeper < last").drop("last"))
    gone = (used.join(common, "template").where("doc_id > keeper").select("doc_id", "version", "line")
            .union(lines.join(copied, ["leaf", "wording"]).where("doc_id > keeper").select("doc_id", "version", "line"))
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    return (texts.join(gone, ["doc_id", "version"], "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("dropped_lines")))


def documents_without_template_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that earlier documents hold."""
    return drop_template_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
