"""DuckDB SQL equivalents of the silver queries."""

from firmlake.queries import common_sql as sql

SILVER_COMPANIES_CLEAN = sql.CLEAN_COMPANIES
SILVER_PARTNERS_CLEAN = sql.CLEAN_PARTNERS
SILVER_COMPANIES_RUN = sql.final_history(sql.CLEAN_COMPANIES)
SILVER_PARTNERS_RUN = sql.LATEST_PARTNERS

_NORMALIZED_CAPITAL = """CASE WHEN contains(capital_social, ',')
    THEN replace(replace(capital_social, '.', ''), ',', '.')
    ELSE coalesce(capital_social, '0') END"""

COMPANIES_CLEAN_STRICT = sql.clean_companies(
    "regexp_full_match(cnpj, '[0-9]{8}')",
    sql.number(_NORMALIZED_CAPITAL, "DECIMAL(18, 2)"),
)

PARTNERS_CLEAN_UNMASKED = f"""
    SELECT data_referencia, cnpj, tipo_socio, nome_socio, raw AS documento_socio,
        CASE WHEN count(codigo_qualificacao_socio) = count(*)
            THEN min(codigo_qualificacao_socio) END AS codigo_qualificacao_socio,
        is_estrangeiro
    FROM ({sql.TYPED_PARTNERS}) GROUP BY ALL"""

SILVER_LAYER_RUN = f"""
    WITH history AS MATERIALIZED ({SILVER_COMPANIES_RUN}),
    kept AS (
        SELECT 'empresas' AS entity, data_referencia FROM ({sql.CLEAN_COMPANIES})
        UNION ALL SELECT 'socios', data_referencia FROM ({sql.CLEAN_PARTNERS})),
    totals AS (
        SELECT entity, data_referencia, {sql.month_start("data_referencia")} AS instant,
            count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected,
            (SELECT count(*) FROM kept k
                WHERE k.entity = j.entity AND k.data_referencia = j.data_referencia) AS rows_kept
        FROM ({sql.VALIDATED_ROWS}) j GROUP BY entity, data_referencia)
    SELECT entity, data_referencia, rows_read, rows_rejected,
        rows_read - rows_rejected - rows_kept AS rows_duplicate, rows_kept,
        CASE WHEN entity = 'empresas'
            THEN (SELECT count(*) FROM history WHERE data_fim = instant) END AS versions_closed,
        CASE WHEN entity = 'empresas'
            THEN (SELECT count(*) FROM history WHERE data_inicio = instant) END AS versions_added
    FROM totals"""

_KEY_REJECTION_REASON = """CASE WHEN cnpj IS NULL THEN 'cnpj_null'
    WHEN length(cnpj) <> 8 THEN 'cnpj_length' END"""

COMPANIES_QUARANTINE = f"""
    SELECT *, concat_ws(',', {_KEY_REJECTION_REASON},
        CASE WHEN razao_social IS NULL THEN 'name_null' END) AS reasons
    FROM empresas WHERE reasons <> ''"""

PARTNERS_QUARANTINE = f"""
    SELECT * REPLACE ({sql.MASKED_DOCUMENT} AS documento_socio), {_KEY_REJECTION_REASON} AS reasons
    FROM socios WHERE reasons IS NOT NULL"""

QUARANTINE_REPAIR_REPLAY = """
    WITH damaged AS (
        SELECT data_referencia, cnpj AS raw_cnpj, razao_social,
            regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits,
            CASE WHEN length(digits) BETWEEN 1 AND 8 THEN lpad(digits, 8, '0')
                WHEN length(digits) BETWEEN 12 AND 14 THEN left(digits, 8) END AS repaired
        FROM empresas WHERE length(cnpj) <> 8)
    SELECT data_referencia, raw_cnpj, repaired AS cnpj, razao_social,
        CASE WHEN repaired IS NULL OR razao_social IS NULL THEN 'unrepairable'
            WHEN EXISTS (FROM empresas e WHERE e.cnpj = repaired AND e.razao_social IS NOT NULL
                AND e.data_referencia = d.data_referencia) THEN 'already_loaded'
            WHEN repaired IN (SELECT cnpj FROM empresas_historico) THEN 'recovered'
            ELSE 'unknown_key' END AS outcome
    FROM damaged d"""
