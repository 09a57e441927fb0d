"""DuckDB SQL for the expected results of the network reports."""

from firmlake.queries import common_sql as sql

_OWNERSHIP = """
    SELECT DISTINCT data_referencia, left(documento_socio, 8) AS owner, cnpj FROM socios
    WHERE length(cnpj) = 8 AND tipo_socio = '1' AND regexp_full_match(documento_socio, '[0-9]{14}')
        AND documento_socio <> '99999999999999'"""

# CTEs for a WITH RECURSIVE clause: "owns" is direct ownership and "above" its transitive closure.
_OWNERSHIP_PATH_CTES = f"""
    owns AS MATERIALIZED (FROM ({_OWNERSHIP}) WHERE owner <> cnpj),
    paths AS (
        SELECT *, [owner] AS visited FROM owns
        UNION ALL
        SELECT p.data_referencia, o.owner, p.cnpj, list_append(visited, o.owner)
        FROM paths p JOIN owns o ON o.data_referencia = p.data_referencia AND o.cnpj = p.owner
        WHERE NOT list_contains(visited, o.owner)),
    above AS (
        SELECT data_referencia, owner, cnpj, min(len(visited))::INTEGER AS distance
        FROM paths GROUP BY ALL)"""

ULTIMATE_OWNERS = f"""
    WITH RECURSIVE {_OWNERSHIP_PATH_CTES},
    tops AS (
        FROM above a ANTI JOIN owns o ON o.data_referencia = a.data_referencia AND o.cnpj = a.owner)
    SELECT data_referencia, cnpj, owner AS owner_cnpj, distance
    FROM (SELECT DISTINCT data_referencia, cnpj FROM owns)
    LEFT JOIN tops USING (data_referencia, cnpj)"""

INDIRECT_FOREIGN_OWNERSHIP = f"""
    WITH RECURSIVE {_OWNERSHIP_PATH_CTES},
    sources AS (
        SELECT DISTINCT data_referencia, cnpj AS owner FROM socios
        WHERE length(cnpj) = 8 AND regexp_full_match(documento_socio, '9+'))
    SELECT * FROM (
        SELECT data_referencia, owner AS cnpj, 0 AS distance, owner AS source_cnpj FROM sources
        UNION ALL
        SELECT data_referencia, cnpj, distance, owner
        FROM above JOIN sources USING (data_referencia, owner))
    QUALIFY row_number()
        OVER (PARTITION BY data_referencia, cnpj ORDER BY distance, source_cnpj) = 1"""

OWNERSHIP_CYCLES = f"""
    WITH RECURSIVE {_OWNERSHIP_PATH_CTES},
    members AS (
        SELECT a.data_referencia, a.cnpj, min(a.owner) AS circle_id, count(*) AS circle_size
        FROM above a JOIN above b
            ON a.data_referencia = b.data_referencia AND a.cnpj = b.owner AND a.owner = b.cnpj
        GROUP BY ALL)
    SELECT DISTINCT m.*, bool_or(outside.circle_id IS DISTINCT FROM m.circle_id)
        OVER (PARTITION BY m.data_referencia, m.circle_id) AS has_outside_owner
    FROM members m JOIN owns USING (data_referencia, cnpj)
    LEFT JOIN members outside
        ON outside.data_referencia = m.data_referencia AND outside.cnpj = owns.owner"""

SHARED_PARTNER_PAIRS = f"""
    WITH seats AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY data_referencia, cnpj) AS people FROM ({sql.PEOPLE}))
    SELECT data_referencia, a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS shared_people,
        count(*) / (a.people + b.people - count(*)) AS jaccard
    FROM seats a JOIN seats b USING (data_referencia, nome_socio, documento_socio)
    WHERE a.cnpj < b.cnpj GROUP BY data_referencia, a.cnpj, b.cnpj, a.people, b.people"""

SIMILAR_COMPANY_NAMES = f"""
    WITH trigrams AS MATERIALIZED (
        SELECT cnpj, len(found) AS size, unnest(found) AS trigram FROM (
            SELECT cnpj, list_distinct(
                [substr(razao_social, i, 3) FOR i IN range(1, length(razao_social) - 1)]) AS found
            FROM ({sql.ACTIVE_COMPANIES})))
    SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.cnpj < b.cnpj
    GROUP BY a.cnpj, b.cnpj, a.size, b.size HAVING similarity >= 0.8"""
