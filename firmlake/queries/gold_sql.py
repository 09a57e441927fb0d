"""DuckDB SQL for the expected results of the gold queries."""

from firmlake.queries import common_sql as sql

GOLD_SUMMARY = f"""
    SELECT cnpj, {sql.GOLD_METRICS}
    FROM ({sql.ACTIVE_COMPANIES}) JOIN ({sql.LATEST_PARTNERS}) USING (cnpj)
    GROUP BY cnpj, cod_porte"""

GOLD_LAYER_RUN = GOLD_SUMMARY

GOLD_PUBLISH_RELATIONAL = f"""
    SELECT * REPLACE (
        flag_socio_estrangeiro::INTEGER AS flag_socio_estrangeiro, doc_alvo::INTEGER AS doc_alvo)
    FROM ({GOLD_SUMMARY})"""

GOLD_WIDE_TABLE = f"""
    SELECT cnpj, {sql.ATTRIBUTES},
        (SELECT descricao FROM codigos
            WHERE dominio = 'natureza' AND codigo = natureza_juridica::VARCHAR) AS natureza_label,
        (SELECT descricao FROM codigos WHERE dominio = 'qualificacao'
            AND codigo = printf('%02d', qualificacao_responsavel)) AS qualificacao_label,
        (SELECT descricao FROM codigos
            WHERE dominio = 'porte' AND codigo = cod_porte) AS porte_label,
        count(p.cnpj) AS qtde_socios,
        count(*) FILTER (tipo_socio = 1) AS company_partners,
        count(*) FILTER (tipo_socio = 2) AS person_partners,
        count(*) FILTER (tipo_socio = 3) AS abroad_partners,
        coalesce(bool_or(is_estrangeiro), false) AS flag_socio_estrangeiro,
        cod_porte = '03' AND count(p.cnpj) > 1 AS doc_alvo
    FROM ({sql.ACTIVE_COMPANIES}) LEFT JOIN ({sql.LATEST_PARTNERS}) p USING (cnpj)
    GROUP BY cnpj, {sql.ATTRIBUTES}"""

GOLD_SEGMENT_TOTALS = f"""
    SELECT level, CASE WHEN level IN ('both', 'porte') THEN c.cod_porte END AS cod_porte,
        CASE WHEN level IN ('both', 'natureza') THEN c.natureza_juridica END AS natureza_juridica,
        count(*) AS companies, sum(qtde_socios)::BIGINT AS partners,
        count(*) FILTER (flag_socio_estrangeiro) AS foreign_companies,
        count(*) FILTER (doc_alvo) AS target_companies,
        foreign_companies / companies AS foreign_share
    FROM (
        SELECT *, unnest(['both', 'porte', 'natureza', 'total']) AS level
        FROM ({GOLD_SUMMARY}) JOIN ({sql.ACTIVE_COMPANIES}) USING (cnpj)) c
    GROUP BY 1, 2, 3"""

_MONTHLY_WITH_SIZE = f"""
    SELECT p.data_referencia, p.cnpj, cod_porte, {sql.GOLD_METRICS}
    FROM ({sql.CLEAN_PARTNERS}) p ASOF JOIN ({sql.CLEAN_COMPANIES}) c
        ON c.cnpj = p.cnpj AND p.data_referencia >= c.data_referencia
    GROUP BY p.data_referencia, p.cnpj, cod_porte"""

GOLD_TIME_TRAVEL = f"SELECT * EXCLUDE (cod_porte) FROM ({_MONTHLY_WITH_SIZE})"

GOLD_FLAG_CHANGES = f"""
    WITH months AS ({sql.PARTNER_MONTHS}),
    versions AS MATERIALIZED (
        SELECT step, cnpj, v AS cur
        FROM ({_MONTHLY_WITH_SIZE}) v JOIN months USING (data_referencia)),
    steps AS MATERIALIZED (
        SELECT data_referencia, cnpj, previous_month, cur, prev,
            CASE WHEN prev IS NULL THEN 'entered' WHEN cur IS NULL THEN 'left' END AS moved
        FROM versions
        FULL JOIN (SELECT step + 1 AS step, cnpj, cur AS prev FROM versions) USING (step, cnpj)
        JOIN months USING (step)
        JOIN (SELECT step + 1 AS step, data_referencia AS previous_month FROM months) USING (step))
    SELECT * EXCLUDE (cur, prev, moved), 'doc_alvo' AS flag, cur.doc_alvo IS TRUE AS value,
        coalesce(moved, concat_ws(',',
            CASE WHEN (cur.cod_porte = '03') <> (prev.cod_porte = '03') THEN 'size' END,
            CASE WHEN (cur.qtde_socios > 1) <> (prev.qtde_socios > 1) THEN 'partners' END
        )) AS causes
    FROM steps WHERE (cur.doc_alvo IS TRUE) <> (prev.doc_alvo IS TRUE)
    UNION ALL
    SELECT * EXCLUDE (cur, prev, moved), 'flag_socio_estrangeiro',
        cur.flag_socio_estrangeiro IS TRUE AS value, coalesce(moved, 'partners')
    FROM steps WHERE value <> (prev.flag_socio_estrangeiro IS TRUE)"""

GOLD_INCREMENTAL_UPSERT = f"""
    WITH months AS ({sql.PARTNER_MONTHS}),
    versions AS MATERIALIZED (
        SELECT step, cnpj, struct_pack(qtde_socios, flag_socio_estrangeiro, doc_alvo) AS gold
        FROM ({GOLD_TIME_TRAVEL}) JOIN months USING (data_referencia))
    SELECT data_referencia, cnpj,
        CASE WHEN earlier IS NULL THEN 'insert' WHEN gold IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        gold.*
    FROM versions
    FULL JOIN (SELECT step + 1 AS step, cnpj, gold AS earlier FROM versions) USING (step, cnpj)
    JOIN months USING (step)
    WHERE earlier IS DISTINCT FROM gold"""
