"""Shared DuckDB SQL fragments used to build the expected query results.

The SQL favours readability over performance and shares no code with the Spark jobs.
"""


def cast_integer(expr: str) -> str:
    """Return SQL that casts a raw string expression to a 32-bit integer."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(trunc(try_cast(trim({expr}) AS DOUBLE)) AS INTEGER) END"""


def number(expr: str, data_type: str = "FLOAT") -> str:
    """Return SQL that casts a raw string to a numeric type, accepting scientific notation."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim({expr}) AS {data_type}) END"""


def normalize_name(name: str) -> str:
    """Return SQL that trims spaces from a name and converts it to upper case."""
    return f"upper(replace(trim({name}, ' '), 'ß', 'SS'))"


def values(alias: str) -> str:
    """Return SQL that packs a table alias's five attributes into a row for null-safe comparison."""
    return "row(" + ", ".join(f"{alias}.{name}" for name in ATTRIBUTE_NAMES) + ")"


def joined(alias: str) -> str:
    """Return SQL that concatenates a table alias's five attributes into the change hash input."""
    return (
        "concat_ws('||', "
        + ", ".join(f"{alias}.{name}" for name in ATTRIBUTE_NAMES)
        + ")"
    )


def changed_attributes(old_alias: str, new_alias: str) -> str:
    """Return SQL that lists the names of the attributes that differ between two table aliases."""
    cases = (
        f"CASE WHEN {old_alias}.{name} IS DISTINCT FROM {new_alias}.{name} THEN '{name}' END"
        for name in ATTRIBUTE_NAMES
    )
    return f"concat_ws(',', {', '.join(cases)})"


def month_start(month: str) -> str:
    """Return SQL for the UTC timestamp at the start of a month."""
    return f"CAST({month} || '-01 00:00:00+00' AS TIMESTAMPTZ)"


def typed_companies(condition: str = "true", capital_expr: str | None = None) -> str:
    """Return SQL for the valid company rows matching a condition, typed but not deduplicated."""
    capital_expr = (
        capital_expr or number("coalesce(capital_social, '0')") + " + 0::FLOAT"
    )
    return f"""
        SELECT data_referencia, cnpj, {normalize_name("razao_social")} AS razao_social,
            {cast_integer("natureza_juridica")} AS natureza_juridica,
            {cast_integer("qualificacao_responsavel")} AS qualificacao_responsavel,
            {capital_expr} AS capital_social, coalesce(cod_porte, '99') AS cod_porte
        FROM empresas WHERE length(cnpj) = 8 AND razao_social IS NOT NULL AND {condition}"""


def clean_companies(condition: str = "true", capital_expr: str | None = None) -> str:
    """Return SQL that deduplicates :func:`typed_companies` to one row per month and key."""
    order_by = ", ".join(f"{name} NULLS FIRST" for name in ATTRIBUTE_NAMES)
    return f"""
        SELECT * FROM ({typed_companies(condition, capital_expr)})
        QUALIFY row_number() OVER (PARTITION BY data_referencia, cnpj ORDER BY {order_by}) = 1"""


def merged_histories(snapshots: str, removals: bool = False) -> str:
    """Return SQL for the full history at each ``step``: 0 as stored, then one per merged month."""
    if removals:
        is_unchanged = f"{values('h')} IS NOT DISTINCT FROM {values('s')}"
        should_close = f"h.ativo AND (s.cnpj IS NULL OR NOT {is_unchanged})"
    else:
        is_unchanged = f"{joined('h')} = {joined('s')}"
        should_close = f"h.ativo AND s.cnpj IS NOT NULL AND NOT {is_unchanged}"
    return f"""
        WITH RECURSIVE snapshots AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY data_referencia) AS step,
                {month_start("data_referencia")} AS instant
            FROM ({snapshots})),
        months AS (SELECT DISTINCT step, instant FROM snapshots),
        states AS (
            SELECT 0::BIGINT AS step, * FROM empresas_historico
            UNION ALL (
                SELECT m.step, h.* EXCLUDE (step, data_fim, ativo),
                    CASE WHEN {should_close} THEN m.instant ELSE h.data_fim END,
                    h.ativo AND NOT ({should_close})
                FROM states h JOIN months m ON m.step = h.step + 1
                LEFT JOIN snapshots s ON s.step = m.step AND s.cnpj = h.cnpj
                UNION ALL
                SELECT s.step, s.cnpj, {ATTRIBUTES}, s.instant, NULL, true
                FROM snapshots s
                ANTI JOIN states h ON h.ativo AND h.cnpj = s.cnpj AND {is_unchanged}
                WHERE s.step = (SELECT max(step) + 1 FROM states)))
        SELECT * FROM states"""


def final_history(snapshots: str, removals: bool = False) -> str:
    """Return SQL for the history at the last step of :func:`merged_histories`."""
    states = merged_histories(snapshots, removals)
    return f"SELECT * EXCLUDE (step) FROM ({states}) QUALIFY step = max(step) OVER ()"


ATTRIBUTES = "razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte"
ATTRIBUTE_NAMES = ATTRIBUTES.split(", ")
MEMBERSHIP_KEY = "cnpj, tipo_socio, nome_socio, documento_socio"

AUDIT_TIMESTAMP = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
IS_LATE = "strftime(timezone('UTC', data_processamento), '%Y-%m') > data_referencia"

MASKED_DOCUMENT = """CASE WHEN starts_with(documento_socio, '***') THEN documento_socio
    ELSE '***' || right(documento_socio, 6) || '**' END"""

# All rows from both bronze tables, with a flag for those that fail silver validation.
VALIDATED_ROWS = """
    SELECT 'empresas' AS entity, cnpj, data_referencia, data_processamento,
        length(cnpj) IS DISTINCT FROM 8 OR razao_social IS NULL AS rejected FROM empresas
    UNION ALL
    SELECT 'socios', cnpj, data_referencia, data_processamento, length(cnpj) IS DISTINCT FROM 8
    FROM socios"""

CLEAN_COMPANIES = clean_companies()

TYPED_PARTNERS = f"""
    SELECT data_referencia, cnpj, {cast_integer("tipo_socio")} AS tipo_socio,
        coalesce({normalize_name("nome_socio")}, 'NAO INFORMADO') AS nome_socio,
        {MASKED_DOCUMENT} AS documento_socio, codigo_qualificacao_socio,
        coalesce(regexp_full_match(socios.documento_socio, '9+'), false) AS is_estrangeiro,
        socios.documento_socio AS raw, data_processamento
    FROM socios WHERE length(cnpj) = 8"""

CLEAN_PARTNERS = f"""
    SELECT * EXCLUDE (raw, data_processamento) FROM ({TYPED_PARTNERS})
    QUALIFY row_number() OVER (PARTITION BY data_referencia, {MEMBERSHIP_KEY}
        ORDER BY raw NULLS FIRST, codigo_qualificacao_socio NULLS FIRST) = 1"""

LATEST_PARTNERS = f"""
    SELECT * EXCLUDE (data_referencia) FROM ({CLEAN_PARTNERS})
    WHERE data_referencia = (SELECT max(data_referencia) FROM socios)"""

PARTNER_MONTHS = """
    SELECT data_referencia, row_number() OVER (ORDER BY data_referencia) AS step
    FROM socios GROUP BY data_referencia"""

PEOPLE = f"""
    SELECT data_referencia, cnpj, nome_socio, documento_socio FROM ({CLEAN_PARTNERS})
    WHERE tipo_socio = 2 AND documento_socio IS NOT NULL
        AND nome_socio NOT IN ('', 'NAO INFORMADO')"""

ACTIVE_COMPANIES = """
    SELECT * FROM empresas_historico WHERE ativo
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_inicio DESC) = 1"""

_NUMBERED_VERSIONS = """
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_inicio) AS version_no
    FROM empresas_historico"""

# FROM clause fragment that joins each version ("cur") to the previous version ("prev").
VERSION_PAIRS = f"""({_NUMBERED_VERSIONS}) cur LEFT JOIN ({_NUMBERED_VERSIONS}) prev
    ON prev.cnpj = cur.cnpj AND prev.version_no = cur.version_no - 1"""

# Gold aggregate columns. Expects partner rows grouped by company and cod_porte.
GOLD_METRICS = """count(*) AS qtde_socios, bool_or(is_estrangeiro) AS flag_socio_estrangeiro,
    cod_porte = '03' AND count(*) > 1 AS doc_alvo"""

ANSWERED_REQUESTS = """
    SELECT consulta_id, r.cnpj, recebido_em, asked_at,
        CASE WHEN h.cnpj IS NOT NULL THEN 'found'
            WHEN r.cnpj IN (SELECT cnpj FROM empresas_historico) THEN 'no_version'
            ELSE 'unknown_key' END AS outcome,
        razao_social, capital_social, cod_porte, data_inicio
    FROM (SELECT DISTINCT *, coalesce(instante, recebido_em) AS asked_at FROM consultas) r
    LEFT JOIN empresas_historico h ON h.cnpj = r.cnpj AND data_inicio <= asked_at
        AND coalesce(data_fim, TIMESTAMPTZ 'infinity') > asked_at
    QUALIFY row_number() OVER (PARTITION BY consulta_id ORDER BY data_inicio DESC) = 1"""
