"""A repeatable synthetic star schema of ten dimensions and three facts.

Generated warehouses let dashboards and loads be tested at any size
without real user data. Schemas and value domains follow the app: report
and waste types, statuses, genders, badges, material names. Dimension ids
are row numbers plus one (bigint keys) or version-4 UUIDs derived from the
row number (text keys), so a fact samples a key by drawing a row number
and computing that row's id: every dimension row is equally likely, no
key is ever collected, and every fact key resolves to a written row.

The jobs that take ``(spark, source_dir)`` size each generated table like
the source table it stands for and date it by that table's newest update,
so generated data grows with the source.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.functions.timestamps import parse_timestamp
from sortlake.operators import synth as G
from sortlake.sources.files import lake_for, read_source_table, write_tables
from sortlake.sources.publish import ensure_database, publish

SEED = 42
EPOCH = dt.datetime(1970, 1, 1)

# Value domains of the app.
REPORT_TYPES = ["rubbish", "littering"]
WASTE_TYPES = {
    "rubbish": ["sampah basah", "sampah kering", "sampah basah, sampah kering"],
    "littering": ["organik", "anorganik", "berbahaya"],
}
STATUSES = ["need review", "approve", "reject"]
GENDERS = ["laki-laki", "perempuan"]
BADGES = ["bronze", "silver", "gold", "platinum"]
ROLES = ["admin", "super_admin"]
# The ten material names of the material dictionary.
MATERIALS = ["plastik", "kaca", "kayu", "kertas", "baterai", "besi", "limbah berbahaya",
             "limbah beracun", "sisa makanan", "tak terdeteksi"]

# Invented vocabulary for generated text, names and places.
VOCABULARY = [
    "sampah", "plastik", "botol", "kardus", "daur", "ulang", "bersih", "lingkungan", "sungai", "taman",
    "jalan", "warga", "kompos", "organik", "limbah", "kertas", "kaleng", "pilah", "buang", "tempat",
    "recycle", "waste", "bottle", "clean", "river", "park", "street", "collect", "reuse", "green",
    "community", "bin", "paper", "glass", "metal", "report", "challenge", "point", "badge", "video",
]
FIRST_NAMES = ["Adi", "Budi", "Citra", "Dewi", "Eka", "Fajar", "Gita", "Hadi", "Intan", "Joko",
               "Kartika", "Lestari", "Maya", "Nanda", "Oka", "Putri", "Rani", "Sari", "Tono", "Wulan"]
LAST_NAMES = ["Pratama", "Saputra", "Wijaya", "Santoso", "Hidayat", "Lestari", "Kusuma", "Nugroho",
              "Rahmawati", "Setiawan", "Susanto", "Utami", "Wibowo", "Yulianti", "Halim", "Gunawan"]
STREETS = ["Merdeka", "Sudirman", "Thamrin", "Diponegoro", "Gatot Subroto", "Ahmad Yani", "Pemuda",
           "Veteran", "Pahlawan", "Kenanga", "Melati", "Mawar", "Cempaka", "Flamboyan"]
CITIES = ["Jakarta", "Bandung", "Surabaya", "Medan", "Semarang", "Makassar", "Palembang", "Yogyakarta",
          "Denpasar", "Malang", "Bogor", "Padang", "Pontianak", "Manado", "Balikpapan", "Mataram"]
PROVINCES = ["DKI Jakarta", "Jawa Barat", "Jawa Timur", "Sumatera Utara", "Jawa Tengah",
             "Sulawesi Selatan", "Sumatera Selatan", "DI Yogyakarta", "Bali", "Sumatera Barat",
             "Kalimantan Barat", "Sulawesi Utara", "Kalimantan Timur", "Nusa Tenggara Barat"]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.id"]

DIMENSIONS = ("reports", "location_reports", "users", "waste_materials", "task_users_challange",
              "task_challange", "task_steps", "admins", "contents", "categories")
FACTS = ("fact_reporting", "fact_challange", "fact_conten")
UUID_KEYED = ("reports", "waste_materials")


def _year_start(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime(as_of.year, 1, 1)


def _audit(seed: int, t: str, as_of: dt.datetime, deleted: bool = True) -> list[Column]:
    cols = [G.timestamp_between(seed, t, "created_at", EPOCH, as_of).alias("created_at"),
            G.timestamp_between(seed, t, "updated_at", EPOCH, as_of).alias("updated_at")]
    if deleted:
        cols.append(G.timestamp_between(seed, t, "deleted_at", _year_start(as_of), as_of).alias("deleted_at"))
    return cols


def _name(seed: int, t: str) -> Column:
    return F.concat_ws(" ", G.choice(seed, t, "first_name", FIRST_NAMES), G.choice(seed, t, "last_name", LAST_NAMES))


def _address(seed: int, t: str, with_newline: bool = False) -> Column:
    street = F.concat(F.lit("Jl. "), G.choice(seed, t, "street", STREETS), F.lit(" No. "),
                      G.int_between(seed, t, "number", 1, 250).cast("string"))
    if not with_newline:
        return street
    sep = F.when(G.boolean(seed, t, "address_break"), F.lit("\n")).otherwise(F.lit(", "))
    return F.concat(street, sep, G.choice(seed, t, "address_city", CITIES))


def _row_id() -> Column:
    return (F.col("id") + 1).alias("id")


def dimension(spark: SparkSession, table: str, n: int, seed: int = SEED,
              as_of: dt.datetime = dt.datetime(2024, 7, 6), partitions: int | None = None) -> DataFrame:
    """One generated dimension of ``n`` rows."""
    t, r = table, G.rows(spark, n, partitions)
    if t == "reports":
        rt = G.choice(seed, t, "report_type", REPORT_TYPES)
        return r.select(
            G.uuid4(seed, t, "id").alias("id"), rt.alias("report_type"),
            G.choice_given(seed, t, "waste_type", rt, WASTE_TYPES).alias("waste_type"),
            G.sentence(seed, t, "title", VOCABULARY).alias("title"),
            G.text(seed, t, "description", VOCABULARY, 200).alias("description"),
            G.choice(seed, t, "status", STATUSES).alias("status"),
            G.text(seed, t, "reason", VOCABULARY, 200).alias("reason"), *_audit(seed, t, as_of))
    if t == "location_reports":
        return r.select(
            _row_id(), G.double_between(seed, t, "longtitude", -180.0, 180.0).alias("longtitude"),
            G.double_between(seed, t, "langtitude", -90.0, 90.0).alias("langtitude"),
            _address(seed, t, with_newline=True).alias("address"),
            G.choice(seed, t, "city", CITIES).alias("city"), G.choice(seed, t, "province", PROVINCES).alias("province"))
    if t == "users":
        name = _name(seed, t)
        email = F.concat(F.lower(F.regexp_replace(name, " ", ".")), F.lit("."), (F.col("id") + 1).cast("string"),
                         F.lit("@"), G.choice(seed, t, "email_domain", EMAIL_DOMAINS))
        born_from = (as_of.date().replace(year=as_of.year - 115) if not (as_of.month == 2 and as_of.day == 29)
                     else dt.date(as_of.year - 115, 2, 28))
        return r.select(
            _row_id(), name.alias("name"), email.alias("email"),
            G.int_between(seed, t, "phone_number", 10 ** 15, 10 ** 16 - 1).alias("phone_number"),
            G.int_between(seed, t, "point", 0, 1000).alias("point"), G.choice(seed, t, "gender", GENDERS).alias("gender"),
            G.date_between(seed, t, "birth_date", born_from, as_of.date()).alias("birth_date"),
            _address(seed, t).alias("address"), G.choice(seed, t, "badge", BADGES).alias("badge"),
            *_audit(seed, t, as_of))
    if t == "waste_materials":
        return r.select(G.uuid4(seed, t, "id").alias("id"), G.choice(seed, t, "type", MATERIALS).alias("type"),
                        *_audit(seed, t, as_of))
    if t == "task_users_challange":
        return r.select(_row_id(), G.choice(seed, t, "status", STATUSES).alias("status"),
                        *_audit(seed, t, as_of, deleted=False))
    if t == "task_challange":
        return r.select(
            _row_id(), G.sentence(seed, t, "title", VOCABULARY).alias("title"),
            G.text(seed, t, "description", VOCABULARY, 255).alias("description"),
            G.int_between(seed, t, "point", 0, 1000).alias("point"),
            G.timestamp_between(seed, t, "start_date", EPOCH, as_of).alias("start_date"),
            G.timestamp_between(seed, t, "end_date", EPOCH, as_of).alias("end_date"),
            G.boolean(seed, t, "status").alias("status"), *_audit(seed, t, as_of, deleted=False))
    if t == "task_steps":
        return r.select(_row_id(), G.sentence(seed, t, "title", VOCABULARY).alias("title"),
                        G.text(seed, t, "description", VOCABULARY, 255).alias("description"),
                        *_audit(seed, t, as_of, deleted=False))
    if t == "admins":
        return r.select(_row_id(), _name(seed, t).alias("name"), G.choice(seed, t, "role", ROLES).alias("role"),
                        *_audit(seed, t, as_of))
    if t == "contents":
        return r.select(_row_id(), G.sentence(seed, t, "title_content", VOCABULARY, 5, 7).alias("title_content"),
                        G.text(seed, t, "description", VOCABULARY, 255).alias("description"),
                        *_audit(seed, t, as_of, deleted=False))
    if t == "categories":
        return r.select(_row_id(), F.initcap(G.choice(seed, t, "name", VOCABULARY)).alias("name"),
                        *_audit(seed, t, as_of, deleted=False))
    raise ValueError(f"unknown synthetic dimension {table}")


# Fact name -> (key column, dimension) pairs, then the measure column.
FACT_KEYS: dict[str, tuple[list[tuple[str, str]], str]] = {
    "fact_reporting": ([("users_id", "users"), ("reports_id", "reports"),
                        ("waste_materials_id", "waste_materials"), ("location_reports_id", "location_reports")],
                       "count_reporting"),
    "fact_challange": ([("users_id", "users"), ("task_users_challange_id", "task_users_challange"),
                        ("task_steps_id", "task_steps"), ("task_challange_id", "task_challange"),
                        ("admins_id", "admins")], "count_challange"),
    "fact_conten": ([("contents_id", "contents"), ("categories_id", "categories"), ("admins_id", "admins")],
                    "count_conten"),
}


def dimension_key(seed: int, dim: str, row: Column) -> Column:
    """The id of row number ``row`` of a generated dimension."""
    return G.uuid4(seed, dim, "id", row) if dim in UUID_KEYED else (row + 1).cast("bigint")


def fact(spark: SparkSession, name: str, n: int, dim_rows: dict[str, int], seed: int = SEED,
         partitions: int | None = None) -> DataFrame:
    """A fact of ``n`` rows whose keys are drawn uniformly, with replacement, from the dimensions."""
    keys, measure = FACT_KEYS[name]
    cols = [_row_id()]
    for col, dim in keys:
        if dim_rows[dim] < 1:
            raise ValueError(f"dimension {dim} is empty")
        cols.append(dimension_key(seed, dim, G.sample_index(seed, name, col, dim_rows[dim])).alias(col))
    cols.append(G.int_between(seed, name, measure, 1, 100).alias(measure))
    return G.rows(spark, n, partitions).select(*cols)


def generate_warehouse(spark: SparkSession, root: str, n: int, seed: int = SEED,
                       as_of: dt.datetime = dt.datetime(2024, 7, 6)) -> dict[str, int]:
    """Write ten dimensions, then three facts sized by the written dimensions; rows per table."""
    dims = {t: dimension(spark, t, n, seed, as_of) for t in DIMENSIONS}
    counts = write_tables(dims, {t: f"{root}/{t}" for t in DIMENSIONS})
    facts = {f: fact(spark, f, n, counts, seed) for f in FACTS}
    counts.update(write_tables(facts, {f: f"{root}/{f}" for f in FACTS}))
    return counts


# Jobs over a source folder.

def _size_and_as_of(spark: SparkSession, source_dir: str, table: str) -> tuple[int, dt.datetime]:
    row = read_source_table(spark, source_dir, table).agg(
        F.count(F.lit(1)).alias("n"), F.max(parse_timestamp("updated_at")).alias("t")).collect()[0]
    return int(row["n"]), (row["t"] or dt.datetime(2024, 7, 6))


def _dimension_job(spark: SparkSession, source_dir: str, source_table: str, table: str) -> DataFrame:
    n, as_of = _size_and_as_of(spark, source_dir, source_table)
    return dimension(spark, table, n, SEED, as_of)


def synth_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated reports dimension, as many rows as the source reports."""
    return _dimension_job(spark, source_dir, "reports", "reports")


def synth_location_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated report locations (source's misspelt coordinate names), one per source report."""
    return _dimension_job(spark, source_dir, "reports", "location_reports")


def synth_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated users dimension, as many rows as the source users."""
    return _dimension_job(spark, source_dir, "users", "users")


def synth_task_challange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated challenges dimension, as many rows as the source challenges."""
    return _dimension_job(spark, source_dir, "task_challenges", "task_challange")


def _fact_job(spark: SparkSession, source_dir: str, name: str, fact_source: str) -> DataFrame:
    """As many rows as the source table; the keys are those of the dimensions that ``synth_warehouse`` writes."""
    n, _ = _size_and_as_of(spark, source_dir, fact_source)
    dimension_rows, _ = _size_and_as_of(spark, source_dir, "reports")
    return fact(spark, name, n, dict.fromkeys(DIMENSIONS, dimension_rows), SEED)


def synth_fact_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated reporting fact, one row per source material row."""
    return _fact_job(spark, source_dir, "fact_reporting", "report_waste_materials")


def synth_fact_challange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated challenge fact, one row per source attempt."""
    return _fact_job(spark, source_dir, "fact_challange", "user_task_challenges")


def synth_fact_conten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated content fact, one row per source video."""
    return _fact_job(spark, source_dir, "fact_conten", "videos")


def synth_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate and write the synthetic star schema, as many rows per table as source reports."""
    n, as_of = _size_and_as_of(spark, source_dir, "reports")
    root = lake_for(spark, source_dir).path("synthetic")
    counts = generate_warehouse(spark, root, n, SEED, as_of)
    return spark.createDataFrame([(t, counts[t]) for t in (*DIMENSIONS, *FACTS)],
                                 "table_name string, row_count bigint")


def publish_append(spark: SparkSession, source_dir: str, loads: int = 2) -> DataFrame:
    """Append the synthetic warehouse ``loads`` times into a new target database."""
    n, as_of = _size_and_as_of(spark, source_dir, "reports")
    lake = lake_for(spark, source_dir)
    root = lake.path("synthetic")
    counts = generate_warehouse(spark, root, n, SEED, as_of)
    db = "synthetic_" + uuid.uuid4().hex[:12]
    location = lake.path("catalog", db)
    ensure_database(spark, db, location)
    tables = {t: spark.read.parquet(f"{root}/{t}") for t in (*DIMENSIONS, *FACTS)}
    for _ in range(loads):
        publish(tables, db, "append", paths={t: f"{location}/{t}" for t in tables})
    back = {t: spark.table(f"`{db}`.`{t}`").count() for t in tables}
    return spark.createDataFrame([(t, back[t]) for t in tables], "table_name string, row_count bigint")
