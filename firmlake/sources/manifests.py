"""Parse and build JSON manifests, which record a delivery's contents and data version."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode_outer,
    first,
    format_string,
    from_json,
    json_array_length,
    lag,
    lead,
    length,
    lit,
    replace,
    size,
    struct,
    substr,
    to_json,
    when,
)

from firmlake.functions.dates import format_load_time
from firmlake.schemas import MONTH

# Manifest status values.
SUCCEEDED = "sucesso"
FAILED = "falha"

MANIFEST_SCHEMA = """
    data_referencia string, url_base string, data_execucao string, status string,
    versao_dados string, id_versao string,
    arquivos map<string, struct<
        url: string, versao_dados: string, data_download: string, tamanho_mb: double,
        csvs_extraidos: array<string>, erro: string>>
"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed_text",
}


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object, regardless of its fields."""
    parsed = from_json(text, "unparsed_text string", _STRICT_JSON)
    # The parser stops after the first value, so wrap the text in an array to detect trailing data.
    value_count = json_array_length(concat(lit("["), text, lit(",0]")))
    well_formed = (
        text.rlike(r"\A\s*\{") & parsed["unparsed_text"].isNull() & (value_count == 2)
    )
    return coalesce(well_formed, lit(False))


def parse_manifests(raw_df: DataFrame) -> DataFrame:
    """Return ``entrega_id``, ``readable`` and the parsed ``conteudo`` fields (null if invalid)."""
    manifest = when(col("readable"), from_json("conteudo", MANIFEST_SCHEMA))
    return (
        raw_df.withColumn("readable", is_json_object(col("conteudo")))
        .withColumn("manifest", manifest)
        .select("entrega_id", "readable", "manifest.*")
    )


def list_archives(manifests_df: DataFrame) -> DataFrame:
    """Flatten parsed manifests to one row per extracted file, keeping those with no files."""
    return (
        manifests_df.select(
            "*", explode_outer("arquivos").alias("archive_name", "archive")
        )
        .withColumn("extracted_file", explode_outer("archive.csvs_extraidos"))
        .select(
            "entrega_id",
            "readable",
            MONTH,
            "status",
            "id_versao",
            "archive_name",
            "archive.versao_dados",
            "archive.tamanho_mb",
            "archive.erro",
            "extracted_file",
        )
    )


def version_id(month: Column, version: Column) -> Column:
    """Build the ID of a monthly data release, such as ``2025-09_v20250914``."""
    return concat(month, lit("_v"), replace(version, lit("-")))


def build_manifests(
    inspected_df: DataFrame, run_time: datetime, source_url: str | None = None
) -> DataFrame:
    """Build delivery manifests from inspected archives, with one row per attempted archive.

    Archives are attempted in name order, up to and including the first unreadable one. Each row
    holds a fragment of its delivery's JSON in ``piece``, and a delivery's rows are contiguous, so
    a manifest of any size can be written without being held in memory. The row marked ``is_last``
    has the delivery's status, counts and data version. The version comes from the first archive,
    or is null if the delivery failed.

    ``source_url`` is the optional parent URL of the monthly source folders, to be recorded in the
    manifest.
    """
    delivery_keys = [MONTH, "entrega_id"]
    sort_keys = ["nome", "arquivo_id"]
    window = Window.partitionBy(*delivery_keys).orderBy(*sort_keys)
    failed = col("erro").isNotNull()
    base_url = concat(lit(source_url and f"{source_url.rstrip('/')}/"), MONTH, lit("/"))
    # Archive names are JSON keys, so append the archive ID to duplicates to keep them unique.
    is_duplicate = lag("nome").over(window) == col("nome")
    json_key = when(is_duplicate, format_string("%s#%d", *sort_keys)).otherwise(
        col("nome")
    )
    archive_metadata = struct(
        concat(base_url, "nome").alias("url"),
        "versao_dados",
        col("baixado_em").alias("data_download"),
        F.round(col("archive_bytes") / 2**20, 2).alias("tamanho_mb"),
        when(~failed, col("entries.entry_name")).alias("csvs_extraidos"),
        "erro",
    )
    return (
        inspected_df.select(
            *delivery_keys,
            create_map(json_key, archive_metadata).alias("archive"),
            (count("erro").over(window) == failed.cast("int")).alias("is_tried"),
            (failed | lead("nome").over(window).isNull()).alias("is_last"),
            base_url.alias("url_base"),
            lit(format_load_time(run_time)).alias("data_execucao"),
            when(failed, FAILED).otherwise(SUCCEEDED).alias("status"),
            when(~failed, first("versao_dados").over(window)).alias("versao_dados"),
            count("*").over(window).alias("archives_tried"),
            F.sum(size("entries")).over(window).alias("files_extracted"),
        )
        .filter("is_tried")
        .withColumn("id_versao", version_id(col(MONTH), col("versao_dados")))
        .withColumn("piece", _manifest_json_fragment())
        .drop("archive", "is_tried")
        .sortWithinPartitions(*delivery_keys, "archives_tried")
    )


def _manifest_json_fragment() -> Column:
    def serialize_members(value: Column) -> Column:
        text = to_json(value, {"timeZone": "UTC"})
        return substr(text, lit(2), length(text) - 2)

    metadata = struct(
        MONTH, "url_base", "data_execucao", "versao_dados", "id_versao", "status"
    )
    return concat_ws(
        "\n",
        when(col("archives_tried") == 1, '{"arquivos":{').otherwise(","),
        serialize_members(col("archive")),
        when(col("is_last"), format_string("},%s}", serialize_members(metadata))),
    )
