"""DuckDB SQL equivalents of the data quality reports."""

from firmlake.queries import common_sql as sql

_SOURCE_COLUMNS = {
    "empresas": f"cnpj, {sql.ATTRIBUTES}",
    "socios": f"{sql.MEMBERSHIP_KEY}, codigo_qualificacao_socio",
}

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS entity, data_referencia, cnpj, '{column}' AS column_name,
        {column} AS value FROM {table}"""
    for table, columns in _SOURCE_COLUMNS.items()
    for column in columns.split(", ")
)

COLUMN_PROFILE = f"""
    SELECT entity, data_referencia, column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count,
        count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
        count(DISTINCT value) AS distinct_count,
        min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length
    FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL"""

CAST_LOSS_REPORT = f"""
    SELECT data_referencia, column_name, regexp_replace(value, '[0-9]+', '9', 'g') AS shape,
        count(*) AS lost_rows, min(value) AS example
    FROM ({_UNPIVOTED_VALUES})
    WHERE value IS NOT NULL AND CASE
        WHEN column_name = 'capital_social' THEN {sql.number("value")} IS NULL
        WHEN column_name IN ('natureza_juridica', 'qualificacao_responsavel', 'tipo_socio')
            THEN {sql.cast_integer("value")} IS NULL END
    GROUP BY ALL"""

CODE_LIST_CHECK = f"""
    SELECT column_name, value AS code, count(*) AS row_count, count(DISTINCT cnpj) AS companies,
        min(data_referencia) AS first_month, max(data_referencia) AS last_month
    FROM ({_UNPIVOTED_VALUES})
    JOIN (VALUES ('natureza_juridica', 'natureza'), ('qualificacao_responsavel', 'qualificacao'),
        ('cod_porte', 'porte'), ('tipo_socio', 'tipo_socio'),
        ('codigo_qualificacao_socio', 'qualificacao')) lists(column_name, code_list)
        USING (column_name)
    ANTI JOIN codigos ON dominio = code_list AND codigo = value
    WHERE value IS NOT NULL GROUP BY ALL"""

_CONFLICTING_ATTRIBUTES = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sql.ATTRIBUTE_NAMES
)

DUPLICATE_KEY_CONFLICTS = f"""
    SELECT data_referencia, cnpj, count(*) AS row_count,
        count(DISTINCT {sql.values("c")}) AS variants,
        concat_ws(',', {_CONFLICTING_ATTRIBUTES}) AS conflicting_fields
    FROM ({sql.typed_companies()}) c GROUP BY data_referencia, cnpj HAVING variants > 1"""

REFERENTIAL_GAPS = f"""
    WITH keys AS (
        SELECT data_referencia, cnpj, count(DISTINCT entity) AS sides, min(entity) AS side,
            count(*) AS row_count
        FROM ({sql.VALIDATED_ROWS}) WHERE NOT rejected GROUP BY ALL)
    SELECT data_referencia, cnpj, if(side = 'empresas', 'no_partner', 'no_company') AS gap,
        row_count,
        (SELECT max(data_referencia) FROM keys e WHERE e.cnpj = k.cnpj AND e.sides = 2
            AND e.data_referencia < k.data_referencia) AS last_matched_month
    FROM keys k WHERE sides = 1"""

MASK_COLLISION_AUDIT = f"""
    SELECT data_referencia, {sql.MEMBERSHIP_KEY},
        count(DISTINCT raw) FILTER (NOT starts_with(raw, '***')) AS documents,
        count(*) AS row_count, count(DISTINCT is_estrangeiro) = 2 AS flag_conflict
    FROM ({sql.TYPED_PARTNERS}) GROUP BY ALL HAVING documents >= 2"""

CHANGE_HASH_BLIND_SPOTS = f"""
    WITH companies AS MATERIALIZED ({sql.CLEAN_COMPANIES}),
    steps AS MATERIALIZED (
        SELECT cur.data_referencia, cur.cnpj, prev.data_referencia AS previous_month,
            {sql.changed_attributes("prev", "cur")} AS changed_fields,
            {sql.joined("prev")} = {sql.joined("cur")} AS same_text
        FROM companies cur ASOF JOIN companies prev
            ON prev.cnpj = cur.cnpj AND cur.data_referencia > prev.data_referencia)
    SELECT * EXCLUDE (same_text) FROM steps WHERE same_text AND changed_fields <> ''"""

AUDIT_SAMPLE_BY_SIZE = f"""
    SELECT *, stratum_size / ceil(stratum_size / 100) AS weight FROM (
        SELECT cnpj, razao_social, cod_porte,
            row_number() OVER (PARTITION BY cod_porte ORDER BY sha256(cnpj)) AS draw_no,
            count(*) OVER (PARTITION BY cod_porte) AS stratum_size
        FROM ({sql.ACTIVE_COMPANIES}))
    WHERE draw_no <= ceil(stratum_size / 100)"""

SNAPSHOT_COMPLETENESS = f"""
    WITH months AS (
        SELECT *, lag(data_referencia) OVER (PARTITION BY entity ORDER BY data_referencia) AS before
        FROM (SELECT DISTINCT entity, data_referencia FROM ({sql.VALIDATED_ROWS}))),
    keys AS (
        SELECT entity, list(data_referencia) AS seen FROM ({sql.VALIDATED_ROWS})
        WHERE NOT rejected GROUP BY entity, cnpj),
    states AS (
        SELECT entity, data_referencia, list_contains(seen, data_referencia) AS is_in,
            list_contains(seen, before) AS was_in, list_max(seen) > data_referencia AS will_be_in
        FROM months JOIN keys USING (entity))
    SELECT entity, data_referencia, count(*) FILTER (is_in) AS companies,
        count(*) FILTER (is_in AND NOT was_in) AS arrived,
        count(*) FILTER (was_in AND NOT is_in) AS missing,
        count(*) FILTER (was_in AND NOT is_in AND will_be_in) AS returned_later,
        missing / nullif(count(*) FILTER (was_in), 0) AS missing_share
    FROM states GROUP BY entity, data_referencia"""

FOREIGN_FLAG_AUDIT = f"""
    SELECT data_referencia, cnpj, count(*) FILTER (is_estrangeiro) AS flagged_partners,
        count(*) FILTER (tipo_socio = 3) AS abroad_partners,
        count(*) FILTER (NOT is_estrangeiro
            AND regexp_full_match(documento_socio, '[*][*][*]9+[*][*]')) AS masked_placeholders
    FROM ({sql.CLEAN_PARTNERS}) GROUP BY data_referencia, cnpj
    HAVING sign(flagged_partners) <> sign(abroad_partners + masked_placeholders)"""

_DOCUMENT_PATTERN = r"'(^|\D)(\d{11}|\d{3}\.\d{3}\.\d{3}-\d\d)(\D|$)'"

DOCUMENT_EXPOSURE_AUDIT = f"""
    WITH valid AS (
        SELECT 'empresas' AS entity, data_referencia, cnpj, razao_social AS name, NULL AS document
        FROM empresas WHERE length(cnpj) = 8
        UNION ALL
        SELECT 'socios', data_referencia, cnpj, nome_socio, documento_socio
        FROM socios WHERE length(cnpj) = 8)
    SELECT entity, data_referencia, exposure, count(*) AS row_count,
        count(DISTINCT cnpj) AS companies
    FROM (
        SELECT *, 'in_name' AS exposure FROM valid WHERE regexp_matches(name, {_DOCUMENT_PATTERN})
        UNION ALL
        SELECT *, 'short_document' FROM valid
        WHERE length(document) <= 6 AND document NOT LIKE '***%' AND trim(document, '9') <> ''
        UNION ALL
        SELECT *, 'weak_mask' FROM valid
        WHERE document LIKE '***%' AND len(regexp_extract_all(document, '[0-9]')) > 6)
    GROUP BY ALL"""
