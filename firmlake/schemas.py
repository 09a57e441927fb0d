"""The registry's data model: company and partner entities, and the schemas of each layer."""

import re
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

KEY = "cnpj"
MONTH = "data_referencia"
LOADED_AT = "data_processamento"

KEY_LENGTH = 8

# Attributes tracked per company version, in the order used by the source files and change hash.
COMPANY_ATTRIBUTES = (
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "cod_porte",
)
VALIDITY_COLUMNS = ("data_inicio", "data_fim", "ativo")
HISTORY_COLUMNS = (KEY, *COMPANY_ATTRIBUTES, *VALIDITY_COLUMNS)

# Composite key identifying a partner of a company.
MEMBERSHIP_KEY = (KEY, "tipo_socio", "nome_socio", "documento_socio")
ROLE = "codigo_qualificacao_socio"

# Values of tipo_socio.
COMPANY_PARTNER = 1
PERSON_PARTNER = 2
FOREIGN_PARTNER = 3

# Silver defaults for a missing size code and a missing partner name.
UNKNOWN_SIZE = "99"
UNKNOWN_NAME = "NAO INFORMADO"

SILVER_PARTNER_SCHEMA = """cnpj string, tipo_socio int, nome_socio string, documento_socio string,
    codigo_qualificacao_socio string, is_estrangeiro boolean"""

GOLD_TABLE = "df_resultado_final"
GOLD_METRICS = ("qtde_socios", "flag_socio_estrangeiro", "doc_alvo")
_GOLD_METRICS_DDL = (
    "qtde_socios bigint, flag_socio_estrangeiro boolean, doc_alvo boolean"
)
GOLD_SCHEMA = f"cnpj string, {_GOLD_METRICS_DDL}"
GOLD_CHANGE_SCHEMA = (
    f"data_referencia string, cnpj string, change string, {_GOLD_METRICS_DDL}"
)


def is_month(text: str) -> bool:
    """Return whether a string is a valid snapshot month in ``YYYY-MM`` format."""
    return bool(re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", text))


def build_string_schema(*columns: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


@dataclass(frozen=True)
class Entity:
    """A record type, defined by its table name, file name pattern and ordered fields."""

    name: str
    file_pattern: str
    fields: tuple[str, ...]


COMPANIES = Entity("empresas", "*EMPRE*CSV", (KEY, *COMPANY_ATTRIBUTES))
PARTNERS = Entity("socios", "*SOCIO*CSV", (*MEMBERSHIP_KEY, ROLE))

# If a file name matches both patterns, the first entity takes precedence.
ENTITIES = (COMPANIES, PARTNERS)
