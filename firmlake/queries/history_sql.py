"""DuckDB SQL for the expected results of the history queries."""

from firmlake.queries import common_sql as sql

HISTORY_MERGE_WITH_REMOVALS = sql.final_history(sql.CLEAN_COMPANIES, removals=True)
HISTORY_MERGE_RESTART = sql.final_history(sql.CLEAN_COMPANIES)

HISTORY_LATE_ROWS_BACKFILL = f"""
    WITH punctual AS MATERIALIZED ({sql.final_history(sql.clean_companies("NOT " + sql.IS_LATE))}),
    corrected AS MATERIALIZED ({sql.final_history(sql.CLEAN_COMPANIES)})
    SELECT *, 'added' AS correction FROM corrected ANTI JOIN punctual USING (cnpj, data_inicio)
    UNION ALL
    SELECT *, 'removed' FROM punctual ANTI JOIN corrected USING (cnpj, data_inicio)
    UNION ALL
    SELECT *, 'updated' FROM (FROM corrected EXCEPT FROM punctual)
    SEMI JOIN punctual USING (cnpj, data_inicio)"""

HISTORY_MERGE_ACTIONS = f"""
    WITH offered AS (
        SELECT *, dense_rank() OVER (ORDER BY data_referencia) AS step
        FROM ({sql.CLEAN_COMPANIES})),
    held AS (
        SELECT data_referencia, cnpj, list({sql.joined("h")}) FILTER (ativo) AS texts
        FROM ({sql.merged_histories(sql.CLEAN_COMPANIES)}) h
        JOIN (SELECT DISTINCT data_referencia, step FROM offered) m ON m.step = h.step + 1
        GROUP BY ALL)
    SELECT data_referencia, cnpj,
        CASE WHEN s.cnpj IS NULL THEN 'missing' WHEN held.cnpj IS NULL THEN 'new'
            WHEN texts IS NULL THEN 'reopened'
            WHEN list_contains(texts, {sql.joined("s")}) THEN 'unchanged'
            ELSE 'changed' END AS action
    FROM offered s FULL JOIN held USING (data_referencia, cnpj)
    WHERE s.cnpj IS NOT NULL OR texts IS NOT NULL"""

HISTORY_CURRENT_STATE = f"""
    SELECT * EXCLUDE (data_fim, ativo) FROM ({sql.ACTIVE_COMPANIES})
    JOIN (SELECT cnpj, min(data_inicio) AS first_seen, count(*) AS versions
        FROM empresas_historico GROUP BY cnpj) USING (cnpj)"""

HISTORY_AS_OF = f"""
    SELECT * FROM empresas_historico
    WHERE data_inicio <= {sql.AUDIT_TIMESTAMP} AND (data_fim IS NULL OR data_fim > {sql.AUDIT_TIMESTAMP})
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_inicio DESC) = 1"""

HISTORY_POINT_IN_TIME_LOOKUP = (
    f"SELECT * EXCLUDE (recebido_em) FROM ({sql.ANSWERED_REQUESTS})"
)

_OLD_AND_NEW = ", ".join(
    f"prev.{n} AS old_{n}, cur.{n} AS new_{n}" for n in sql.ATTRIBUTE_NAMES
)

HISTORY_CHANGE_LOG = f"""
    SELECT cur.cnpj, cur.data_inicio AS changed_at, cur.version_no::INTEGER AS version_no,
        {sql.changed_attributes("prev", "cur")} AS changed_fields, {_OLD_AND_NEW}
    FROM {sql.VERSION_PAIRS} WHERE prev.cnpj IS NOT NULL AND changed_fields <> ''"""

HISTORY_INTEGRITY_AUDIT = f"""
    SELECT cur.cnpj, count(*) AS versions, count(*) FILTER (cur.ativo) AS active_rows,
        count(*) FILTER (prev.data_fim < cur.data_inicio) AS gap_count,
        count(prev.cnpj) FILTER (prev.data_fim IS NULL OR prev.data_fim > cur.data_inicio)
            AS overlap_count,
        count(prev.cnpj) FILTER ({sql.changed_attributes("prev", "cur")} = '') AS repeat_count
    FROM {sql.VERSION_PAIRS} GROUP BY cur.cnpj
    HAVING active_rows <> 1 OR gap_count > 0 OR overlap_count > 0 OR repeat_count > 0"""

HISTORY_REPAIR = f"""
    WITH remaining AS (
        SELECT cur.*, lead(cur.data_inicio)
            OVER (PARTITION BY cur.cnpj ORDER BY cur.data_inicio) AS next_start
        FROM {sql.VERSION_PAIRS} WHERE prev.cnpj IS NULL OR {sql.changed_attributes("prev", "cur")} <> ''),
    endings AS (
        SELECT cnpj, data_fim, ativo FROM empresas_historico
        QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_inicio DESC) = 1)
    SELECT cnpj, {sql.ATTRIBUTES}, data_inicio, coalesce(next_start, endings.data_fim) AS data_fim,
        next_start IS NULL AND endings.ativo AS ativo
    FROM remaining JOIN endings USING (cnpj)"""

HISTORY_ROLLBACK = f"""
    SELECT * REPLACE (
        CASE WHEN data_fim > {sql.AUDIT_TIMESTAMP} THEN NULL ELSE data_fim END AS data_fim,
        CASE WHEN data_fim > {sql.AUDIT_TIMESTAMP} THEN true ELSE ativo END AS ativo)
    FROM empresas_historico WHERE data_inicio <= {sql.AUDIT_TIMESTAMP}"""
