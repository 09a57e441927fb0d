"""DuckDB SQL reference queries for the exact analytical reports."""

from firmlake.queries import common_sql as sql

COMPANIES_MONTHLY_STOCK = """
    WITH versions AS (
        SELECT cnpj, cod_porte, capital_social, timezone('UTC', data_inicio) AS since,
            coalesce(timezone('UTC', data_fim), TIMESTAMP 'infinity') AS until,
            date_trunc('month', min(since) OVER (PARTITION BY cnpj)) AS first_month
        FROM empresas_historico),
    months AS (
        SELECT first_day, first_day + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS measured
        FROM (SELECT unnest(generate_series(min(first_month), max(since), INTERVAL 1 MONTH))
            AS first_day FROM versions)),
    stock AS (
        FROM months JOIN versions ON since <= measured AND until > measured
        QUALIFY row_number() OVER (PARTITION BY first_day, cnpj ORDER BY since DESC) = 1)
    SELECT strftime(first_day, '%Y-%m') AS month, cod_porte, count(*) AS companies,
        count(*) FILTER (first_month = first_day) AS new_companies,
        sum(capital_social::DOUBLE) AS capital_total
    FROM stock GROUP BY ALL"""

SIZE_TRANSITION_MATRIX = f"""
    SELECT *, moves / sum(moves) OVER (PARTITION BY year, from_porte) AS share FROM (
        SELECT year(timezone('UTC', cur.data_inicio))::INTEGER AS year,
            prev.cod_porte AS from_porte, cur.cod_porte AS to_porte,
            count(*) AS moves, count(DISTINCT cur.cnpj) AS companies
        FROM {sql.VERSION_PAIRS} WHERE prev.cod_porte <> cur.cod_porte GROUP BY ALL)"""

TOP_CAPITAL_INCREASES = f"""
    SELECT year,
        row_number() OVER (PARTITION BY year ORDER BY increase DESC, cnpj, changed_at)::INTEGER
            AS rank_no,
        * EXCLUDE (year)
    FROM (
        SELECT year(timezone('UTC', cur.data_inicio))::INTEGER AS year, cur.cnpj, cur.razao_social,
            cur.data_inicio AS changed_at, prev.capital_social AS old_capital,
            cur.capital_social AS new_capital, new_capital::DOUBLE - old_capital::DOUBLE AS increase
        FROM {sql.VERSION_PAIRS} WHERE new_capital > old_capital)
    QUALIFY rank_no <= 100"""

PARTNER_TURNOVER = f"""
    WITH months AS ({sql.PARTNER_MONTHS}),
    seats AS MATERIALIZED (
        SELECT step, cnpj, row(tipo_socio, nome_socio, documento_socio) AS partner,
            codigo_qualificacao_socio AS role
        FROM ({sql.CLEAN_PARTNERS}) JOIN months USING (data_referencia))
    SELECT data_referencia, coalesce(cur.cnpj, prev.cnpj) AS cnpj,
        count(*) FILTER (prev.cnpj IS NULL) AS joined,
        count(*) FILTER (cur.cnpj IS NULL) AS departed,
        count(*) FILTER (cur.cnpj = prev.cnpj) AS stayed,
        count(*) FILTER (cur.cnpj = prev.cnpj AND cur.role IS DISTINCT FROM prev.role)
            AS role_changed
    FROM seats cur FULL JOIN seats prev ON prev.step + 1 = cur.step AND prev.cnpj = cur.cnpj
        AND prev.partner IS NOT DISTINCT FROM cur.partner
    JOIN months ON months.step = coalesce(cur.step, prev.step + 1) AND months.step > 1
    GROUP BY 1, 2 HAVING joined > 0 OR departed > 0 OR role_changed > 0"""

PARTNER_TENURE_SPELLS = f"""
    WITH seats AS (
        SELECT *, lag(step) OVER (PARTITION BY {sql.MEMBERSHIP_KEY} ORDER BY step) AS earlier
        FROM ({sql.CLEAN_PARTNERS}) JOIN ({sql.PARTNER_MONTHS}) USING (data_referencia)),
    runs AS (
        SELECT *, max(data_referencia) FILTER (earlier IS DISTINCT FROM step - 1)
            OVER (PARTITION BY {sql.MEMBERSHIP_KEY} ORDER BY step) AS first_month
        FROM seats)
    SELECT {sql.MEMBERSHIP_KEY}, first_month, max(data_referencia) AS last_month,
        count(*)::INTEGER AS snapshots,
        max(data_referencia) = (SELECT max(data_referencia) FROM socios) AS ongoing
    FROM runs GROUP BY {sql.MEMBERSHIP_KEY}, first_month"""

PARTNER_PORTFOLIOS = f"""
    SELECT data_referencia, nome_socio, documento_socio, count(DISTINCT cnpj) AS companies,
        count(*) FILTER (partners = 1) AS sole_partner_in, count(c.cnpj) AS known_companies,
        sum(capital_social::DOUBLE) AS capital_total
    FROM ({sql.PEOPLE})
    JOIN (SELECT data_referencia, cnpj, count(*) AS partners FROM ({sql.CLEAN_PARTNERS})
        GROUP BY ALL) USING (data_referencia, cnpj)
    LEFT JOIN ({sql.CLEAN_COMPANIES}) c USING (data_referencia, cnpj)
    GROUP BY ALL HAVING companies >= 2"""
