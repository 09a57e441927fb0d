"""DuckDB SQL for the expected output of the streaming jobs after their feeds are consumed."""

from firmlake.queries import common_sql as sql

STREAM_QUALITY_WINDOWS = f"""
    SELECT entity, to_timestamp(floor(epoch(data_processamento) / 21600) * 21600) AS window_start,
        count(*) AS row_count, count(*) FILTER (rejected) AS rejected_rows,
        count(*) FILTER ({sql.IS_LATE}) AS late_rows
    FROM ({sql.VALIDATED_ROWS}) GROUP BY ALL"""

STREAM_COMPANY_LATEST = f"""
    SELECT cnpj, {sql.ATTRIBUTES}, data_referencia,
        min(data_referencia) OVER (PARTITION BY cnpj) AS first_month
    FROM ({sql.CLEAN_COMPANIES})
    QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY cnpj)"""

STREAM_HISTORY_MERGE = f"""
    WITH starts AS (
        SELECT cnpj, {sql.ATTRIBUTES}, {sql.month_start("data_referencia")} AS data_inicio
        FROM ({sql.CLEAN_COMPANIES}) c
        QUALIFY {sql.joined("c")} IS DISTINCT FROM
            lag({sql.joined("c")}) OVER (PARTITION BY cnpj ORDER BY data_referencia))
    SELECT *, lead(data_inicio) OVER (PARTITION BY cnpj ORDER BY data_inicio) AS data_fim,
        data_fim IS NULL AS ativo
    FROM starts"""

STREAM_PARTNER_DEDUP = f"""
    SELECT {sql.MEMBERSHIP_KEY}, min(data_processamento) AS first_loaded
    FROM ({sql.TYPED_PARTNERS}) GROUP BY ALL"""

STREAM_GOLD_REFRESH = f"""
    SELECT data_referencia, cnpj, {sql.GOLD_METRICS}
    FROM ({sql.ACTIVE_COMPANIES}) JOIN ({sql.CLEAN_PARTNERS}) USING (cnpj)
    GROUP BY data_referencia, cnpj, cod_porte"""

STREAM_PARTNER_COMPANY_MATCH = """
    SELECT p.*, count(e.cnpj) > 0 AS matched, min(e.data_processamento) AS company_loaded
    FROM (
        SELECT data_referencia, cnpj, data_processamento, count(*) AS partner_rows
        FROM socios WHERE length(cnpj) = 8 GROUP BY ALL) p
    LEFT JOIN empresas e ON e.cnpj = p.cnpj AND e.data_referencia = p.data_referencia
        AND e.razao_social IS NOT NULL
        AND abs(epoch_us(e.data_processamento) - epoch_us(p.data_processamento)) <= 86400000000
    GROUP BY ALL"""

STREAM_LOOKUP_ANSWERS = f"""
    SELECT timezone('UTC', recebido_em)::DATE AS day, count(*) AS requests,
        count(*) FILTER (outcome = 'found') AS found,
        count(*) FILTER (outcome = 'no_version') AS no_version,
        count(*) FILTER (outcome = 'unknown_key') AS unknown_key
    FROM ({sql.ANSWERED_REQUESTS}) GROUP BY ALL"""
