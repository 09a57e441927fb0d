"""DuckDB SQL for the expected results of the landing queries that don't parse delimited text."""

LANDING_FILE_DISCOVERY = """
    SELECT caminho, string_split(caminho, '/')[-1] AS file_name,
        CASE WHEN file_name GLOB '*EMPRE*CSV' THEN 'empresas'
            WHEN file_name GLOB '*SOCIO*CSV' THEN 'socios' END AS entity,
        octet_length(conteudo) AS size_bytes,
        strftime(timezone('UTC', modificado_em), '%Y-%m-%d') AS versao_dados
    FROM arquivos_csv"""

MANIFEST_ARCHIVE_LISTING = r"""
    WITH manifests AS (
        SELECT entrega_id, json_valid(conteudo) AND regexp_matches(conteudo, '^\s*\{') AS readable,
            CASE WHEN readable THEN conteudo END::JSON AS body
        FROM manifestos),
    archives AS (
        SELECT entrega_id, entry.key AS archive_name, entry.value AS archive
        FROM (SELECT entrega_id, unnest(map_entries((body -> 'arquivos')::MAP(VARCHAR, JSON)))
            AS entry FROM manifests)),
    files AS (
        SELECT entrega_id, archive_name, unnest(archive ->> '$.csvs_extraidos[*]') AS extracted_file
        FROM archives)
    SELECT entrega_id, readable, body ->> 'data_referencia' AS data_referencia,
        body ->> 'status' AS status, body ->> 'id_versao' AS id_versao, archive_name,
        archive ->> 'versao_dados' AS versao_dados,
        (archive ->> 'tamanho_mb')::DOUBLE AS tamanho_mb, archive ->> 'erro' AS erro, extracted_file
    FROM manifests LEFT JOIN archives USING (entrega_id)
    LEFT JOIN files USING (entrega_id, archive_name)"""

LANDING_MANIFEST_RECONCILE = f"""
    SELECT coalesce(l.entrega_id, f.entrega_id) AS entrega_id, listed_name, arquivo_id,
        CASE WHEN arquivo_id IS NULL THEN 'missing' WHEN listed_name IS NULL THEN 'unlisted'
            ELSE 'present' END AS state
    FROM (
        SELECT DISTINCT entrega_id, extracted_file AS listed_name FROM ({MANIFEST_ARCHIVE_LISTING})
        WHERE extracted_file IS NOT NULL) l
    FULL JOIN arquivos_csv f
        ON f.entrega_id = l.entrega_id AND ends_with(caminho, '/' || listed_name)"""
