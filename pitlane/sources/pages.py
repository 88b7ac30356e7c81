"""Landed JSON response pages of the feed's REST endpoints.

A page is one row ``(page_id, endpoint, page_offset, fetched_at, body)`` whose
body is the envelope ``{"MRData": {"total": ..., "<X>Table": {"<Xs>": [...]}}}``.
Parsing stays in built-in JSON expressions: the envelope is read as a map of
JSON texts, so dynamic table names (``SeasonTable``) and a lone record object in
place of a list are handled without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import int_or_null

# Record list of each endpoint kind (last path segment): table key and list name.
KNOWN_LISTS = {
    "circuits": ("CircuitTable", "Circuits"),
    "constructors": ("ConstructorTable", "Constructors"),
    "drivers": ("DriverTable", "Drivers"),
    "races": ("RaceTable", "Races"),
    "results": ("RaceTable", "Races"),
    "sprint": ("RaceTable", "Races"),
    "qualifying": ("RaceTable", "Races"),
    "pitstops": ("RaceTable", "Races"),
    "laps": ("RaceTable", "Races"),
}
# Tables tried, in order, when the endpoint's own table is absent from a page.
FALLBACK_LISTS = (
    ("CircuitTable", "Circuits"),
    ("ConstructorTable", "Constructors"),
    ("DriverTable", "Drivers"),
    ("RaceTable", "Races"),
)

JSON_MAP = "map<string,string>"


def json_map(text: Column) -> Column:
    """A JSON object as a map of its members' JSON texts (NULL when not an object)."""
    return F.from_json(text, JSON_MAP)


def member(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def json_list(text: Column) -> Column:
    """A JSON array as an array of element texts; a lone object is a one-element list."""
    t = F.ltrim(text)
    return (
        F.when(t.startswith("["), F.from_json(text, "array<string>"))
        .when(t.startswith("{"), F.array(text))
        .otherwise(F.array().cast("array<string>"))
    )


def read_page_files(spark, path: str, root: str | None = None) -> DataFrame:
    """Landed response files (one JSON body per file) as page rows.

    Files are expected at ``<root>/<endpoint>/offset=<n>.json``; the endpoint is
    the file's folder relative to ``root`` (default ``path``), the offset comes
    from the file name, and the fetch time is the file's modification time. Each
    file is read whole, so bodies keep their exact text.
    """
    base = (root or path).rstrip("/")
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    meta = files.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    rel = F.regexp_extract(F.col("file_path"), "^(?:file:)?/*" + base.lstrip("/") + "/(.*)/[^/]+$", 1)
    offset = F.regexp_extract(F.col("file_path"), r"offset=([0-9]+)\.json$", 1).try_cast("int")
    return meta.select(
        F.xxhash64("file_path").alias("page_id"),
        rel.alias("endpoint"),
        F.coalesce(offset, F.lit(0)).alias("page_offset"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


SAVED_PAGE = "value string, endpoint string, page_offset int, fetched_at string, page_id bigint"
SAVED_PAGE_FOLDERS = ("endpoint", "page_offset", "fetched_at", "page_id")


def read_saved_pages(spark, root: str) -> DataFrame:
    """Response files whose folders tell what they hold, as page rows.

    The folders are ``endpoint=<e>/page_offset=<n>/fetched_at=<yyyy-MM-dd HH:mm:ss[.f]>/page_id=<id>``, with
    characters that a folder cannot hold written as ``%`` codes. A filter on the endpoint reads only its files.
    """
    files = spark.read.schema(SAVED_PAGE).option("wholetext", True).text(root)
    return files.select(
        "page_id", "endpoint", "page_offset", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.col("value").alias("body")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``valid`` (the body is one JSON object, nothing before or after it) and ``mrdata`` (the envelope as a map).

    The body is parsed once, as the only element of a list that is followed by the body's own hash: text after the
    object either breaks the list or keeps the parser from reaching the hash. Pages that have both columns stay as they are.
    """
    if {"valid", "mrdata"} <= set(pages.columns):
        return pages
    mark = F.md5("body")
    wrapped = F.concat(F.lit('{"page":['), F.col("body"), F.lit('],"end":"'), mark, F.lit('"}'))
    strict = {"allowSingleQuotes": "false"}
    parsed = pages.withColumn("__parsed", F.from_json(wrapped, "page array<map<string,string>>, end string", strict))
    page = F.get(F.col("__parsed.page"), F.lit(0))
    valid = (F.size("__parsed.page") == 1) & page.isNotNull() & (F.col("__parsed.end") == mark)
    parsed = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return parsed.withColumn("mrdata", F.when(F.col("valid"), json_map(member(page, "MRData")))).drop("__parsed")


# What an endpoint holds, by its last path segment; pages that cannot be read are kept apart.
OTHER_PAGES, INVALID_PAGES = "other", "invalid"


def store_parsed_pages(pages: DataFrame, path: str) -> DataFrame:
    """Parses every page once and stores the result by ``kind`` of endpoint, so that each kind is read alone; returns it."""
    segment = F.element_at(F.split(F.col("endpoint"), "/"), -1)
    kind = F.when(~F.col("valid"), INVALID_PAGES).when(segment.isin(*KNOWN_LISTS), segment).otherwise(OTHER_PAGES)
    parsed = parse_pages(pages).withColumn("kind", kind).withColumn("body", F.when(~F.col("valid"), F.col("body")))
    parsed.write.partitionBy("kind").parquet(path)
    schema = parsed.schema
    return pages.sparkSession.read.schema(schema).parquet(path)


def first_table_key(mrdata: Column) -> Column:
    return F.try_element_at(F.filter(F.map_keys(mrdata), lambda k: k.endswith("Table")), F.lit(1))


def read_pages(pages: DataFrame) -> DataFrame:
    """Every page, repeats included, with its validity, total and first table key."""
    p = parse_pages(pages)
    return p.select(
        "page_id",
        "endpoint",
        "page_offset",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "valid",
        F.when(F.col("valid"), int_or_null(member(F.col("mrdata"), "total"), "bigint")).alias("total"),
        F.when(F.col("valid"), first_table_key(F.col("mrdata"))).alias("table_key"),
    )


def latest_valid_pages(pages: DataFrame) -> DataFrame:
    """Valid pages only; a page fetched again keeps its latest fetch per (endpoint, offset)."""
    p = parse_pages(pages).where(F.col("valid"))
    w = Window.partitionBy("endpoint", "page_offset").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()
    )
    return p.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def invalid_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).where(~F.col("valid")).drop("valid", "mrdata", "kind")


def _choose_list(endpoint: Column, mrdata: Column) -> tuple[Column, Column]:
    seg = F.element_at(F.split(endpoint, "/"), -1)
    first = first_table_key(mrdata)
    table = F.lit(None).cast("string")
    lst = F.lit(None).cast("string")
    known = F.lit(False)
    for s, (t, name) in KNOWN_LISTS.items():
        hit = seg == F.lit(s)
        table = F.when(hit, F.lit(t)).otherwise(table)
        lst = F.when(hit, F.lit(name)).otherwise(lst)
        known = known | hit
    stem = F.regexp_replace(first, "Table$", "")
    derived = F.when(stem.endswith("s"), stem).otherwise(F.concat(stem, F.lit("s")))
    table = F.when(known, table).otherwise(first)
    lst = F.when(known, lst).otherwise(derived)
    present = F.array_contains(F.map_keys(mrdata), table)
    fb_table = F.lit(None).cast("string")
    fb_list = F.lit(None).cast("string")
    for t, name in reversed(FALLBACK_LISTS):
        has = F.array_contains(F.map_keys(mrdata), F.lit(t))
        fb_table = F.when(has, F.lit(t)).otherwise(fb_table)
        fb_list = F.when(has, F.lit(name)).otherwise(fb_list)
    ok = F.coalesce(present, F.lit(False))
    return F.when(ok, table).otherwise(fb_table), F.when(ok, lst).otherwise(fb_list)


def page_lists(pages: DataFrame) -> DataFrame:
    """Per parsed valid page: the chosen ``list_name`` ('Table.List') and the list's JSON text."""
    table, lst = _choose_list(F.col("endpoint"), F.col("mrdata"))
    p = pages.withColumn("__table", table).withColumn("__list", lst)
    list_text = F.expr("try_element_at(from_json(try_element_at(mrdata, __table), 'map<string,string>'), __list)")
    return p.withColumn(
        "list_name", F.when(F.col("__table").isNotNull(), F.concat_ws(".", "__table", "__list"))
    ).withColumn("list_text", list_text).drop("__table", "__list")


def record_count(list_text: Column) -> Column:
    t = F.ltrim(list_text)
    return (
        F.when(t.startswith("["), F.json_array_length(list_text))
        .when(t.startswith("{"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def unwrap_envelope(pages: DataFrame) -> DataFrame:
    """Per valid page (repeats included): the record list chosen for its endpoint and its size."""
    p = page_lists(parse_pages(pages).where(F.col("valid")))
    return p.select("page_id", "endpoint", "list_name", F.coalesce(record_count(F.col("list_text")), F.lit(0)).cast("bigint").alias("record_count"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of each latest valid page: endpoint, offset, fetch time, record JSON."""
    return page_lists(latest_valid_pages(pages)).select(
        "page_id", "endpoint", "page_offset", "fetched_at",
        F.explode(json_list(F.col("list_text"))).alias("record"),
    )
