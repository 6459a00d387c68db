"""Cleaning operators and the declarative rule set of one staged table.

A ``TableRules`` value lists what staging does to one table: decode codes
through a dictionary (a join), then per column parse time text, format
dates, replace characters and fill nulls with defaults (one projection),
then drop rows with too few words, and finally keep one copy of rows that
are equal in every column. Each rule touches one column, so this order
gives the same rows as applying the rules one by one. Rules whose column
is missing from the input are skipped, so a rule set keeps working when
the source drops a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortlake.functions.text import word_count
from sortlake.functions.timestamps import format_date, parse_timestamp


@dataclass(frozen=True)
class Decode:
    """Replace ``column`` by the dictionary value of its exact key.

    ``on_miss='null'`` turns an unknown key into null; ``'keep'`` keeps the
    original text. ``rename`` gives the decoded column a new name in place.
    ``lower`` lower-cases the dictionary value.
    """

    column: str
    dictionary: str
    key: str
    value: str
    on_miss: str = "null"
    rename: str | None = None
    lower: bool = False


@dataclass(frozen=True)
class MinWords:
    """Keep rows whose ``column`` has at least ``n`` words (null drops)."""

    column: str
    n: int


@dataclass(frozen=True)
class TableRules:
    timestamps: tuple[str, ...] = ("created_at", "updated_at", "deleted_at")
    dates: tuple[str, ...] = ()
    decodes: tuple[Decode, ...] = ()
    replacements: tuple[tuple[str, str, str], ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    min_words: tuple[MinWords, ...] = ()


def coerce_timestamps(df: DataFrame, columns) -> DataFrame:
    """Parse the named time-text columns that exist by the timestamp rule."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present}) if present else df


def format_dates(df: DataFrame, columns) -> DataFrame:
    """Parse and reduce the named columns to ``yyyy-MM-dd`` text."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: format_date(parse_timestamp(c)) for c in present}) if present else df


def replace_text(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Literal replacement of every ``old`` by ``new``; null stays null."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.replace(F.col(column), F.lit(old), F.lit(new)))


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """One constant per column, for nulls only."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    if not present:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def filter_min_words(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows whose text has ``n`` or more words; a null text drops."""
    if column not in df.columns:
        return df
    return df.filter(word_count(column) >= n)


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls compare equal.

    Spark removes copies inside each input partition before the shuffle, so
    a row repeated millions of times costs one row per partition.
    """
    return df.dropDuplicates()


def decode(df: DataFrame, rule: Decode, dictionary: DataFrame) -> DataFrame:
    """Dictionary decode through a left join (broadcast when Spark finds it small).

    The dictionary is reduced to one value per key first, so a repeated key
    can never multiply input rows.
    """
    if rule.column not in df.columns:
        return df
    value = F.lower(F.col(rule.value)) if rule.lower else F.col(rule.value)
    dict_df = (
        dictionary.filter(F.col(rule.key).isNotNull())
        .groupBy(F.col(rule.key).alias("__key"))
        .agg(F.min(value).alias("__value"))
    )
    joined = df.join(dict_df, F.col(rule.column) == F.col("__key"), "left")
    decoded: Column = F.col("__value")
    if rule.on_miss == "keep":
        decoded = F.when(F.col("__key").isNull(), F.col(rule.column)).otherwise(F.col("__value"))
    target = rule.rename or rule.column
    cols = [decoded.alias(target) if c == rule.column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def apply_rules(df: DataFrame, rules: TableRules, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """All rules of a table except the final deduplication.

    Dictionary decodes are joins; every other rule is column-local, so all
    of them compose into one projection followed by one filter.
    """
    out = df
    for d in rules.decodes:
        out = decode(out, d, dictionaries[d.dictionary])
    exprs: dict[str, Column] = {c: F.col(c) for c in out.columns}
    for c in rules.timestamps:
        if c in exprs:
            exprs[c] = parse_timestamp(c)
    for c in rules.dates:
        if c in exprs:
            exprs[c] = format_date(parse_timestamp(c))
    for c, old, new in rules.replacements:
        if c in exprs:
            exprs[c] = F.replace(exprs[c], F.lit(old), F.lit(new))
    for c, v in rules.defaults.items():
        if c in exprs:
            exprs[c] = F.coalesce(exprs[c], F.lit(v))
    out = out.select(*[e.alias(c) for c, e in exprs.items()])
    conds = [word_count(m.column) >= m.n for m in rules.min_words if m.column in out.columns]
    for cond in conds:
        out = out.filter(cond)
    return out


def stage(df: DataFrame, rules: TableRules, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Clean one table: the rules in order, then whole-row deduplication."""
    return deduplicate(apply_rules(df, rules, dictionaries))


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; refuses a mapping that would give two columns one name."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would repeat a column name: {names}")
    return df.withColumnsRenamed(mapping)


def drop_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose named columns are all set."""
    return df.dropna(how="any", subset=columns)


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ordered column subset; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*columns)
