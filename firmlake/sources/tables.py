"""Read registry tables stored as ``<name>.parquet`` in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

_PROVENANCE = (
    "data_referencia string, versao_dados string, data_processamento timestamp"
)
_ARCHIVE = """arquivo_id bigint, entrega_id bigint, data_referencia string, nome string,
    last_modified string, baixado_em timestamp, conteudo binary"""

TABLES = {
    # Bronze company and partner records from multiple monthly snapshots.
    "empresas": f"""cnpj string, razao_social string, natureza_juridica string,
        qualificacao_responsavel string, capital_social string, cod_porte string, {_PROVENANCE}""",
    "socios": f"""cnpj string, tipo_socio string, nome_socio string, documento_socio string,
        codigo_qualificacao_socio string, {_PROVENANCE}""",
    # Company history predating those snapshots, one row per cnpj and data_inicio.
    "empresas_historico": """cnpj string, razao_social string, natureza_juridica int,
        qualificacao_responsavel int, capital_social float, cod_porte string,
        data_inicio timestamp, data_fim timestamp, ativo boolean""",
    # Downloaded archives. A delivery (entrega) is one batch for a given month.
    "arquivos_zip": _ARCHIVE,
    # Re-downloaded archives, each with the ID of the archive it is meant to replace.
    "reenvios_zip": f"{_ARCHIVE}, substitui_id bigint",
    # Externally extracted files and their delivery manifests.
    "arquivos_csv": """arquivo_id bigint, entrega_id bigint, caminho string,
        modificado_em timestamp, conteudo binary""",
    "manifestos": "entrega_id bigint, conteudo string",
    # Audit requests: point-in-time lookups of a company's registry record.
    "consultas": "consulta_id bigint, cnpj string, instante timestamp, recebido_em timestamp",
    # The registry's code lists.
    "codigos": "dominio string, codigo string, descricao string",
}

# Arrival timestamp column for each table that can be used as a streaming source.
ARRIVAL_COLUMNS = {
    "empresas": "data_processamento",
    "socios": "data_processamento",
    "arquivos_csv": "modificado_em",
    "consultas": "recebido_em",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
