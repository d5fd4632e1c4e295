"""DuckDB statements for `pagesift.plans.crawls`."""

from pagesift.plans.shared_sql import CRAWL_PAGES, INDEX, integer, build_statement

_FOLDER_PAGES = f"""
named_files AS (
    SELECT {integer("string_split(string_split(file_path, '/')[-1], '.')[1]")} AS doc_id, body
    FROM page_files WHERE body <> ''),
corpus AS (SELECT * FROM named_files WHERE doc_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id) = 1)"""

CORPUS_READ = build_statement(
    CRAWL_PAGES,
    select="SELECT doc_id, title, category, url, pub_date, body FROM records WHERE doc_id IS NOT NULL",
)

CORPUS_READ_FILES = build_statement(_FOLDER_PAGES, select="SELECT * FROM corpus")

CORPUS_VALIDATE = build_statement(
    CRAWL_PAGES,
    select="SELECT file_name, raw_line, reject_reason FROM judged_lines WHERE reject_reason IS NOT NULL",
)

CORPUS_LOAD = build_statement(CRAWL_PAGES, select="SELECT * FROM corpus")

BUILD_INDEX = build_statement(CRAWL_PAGES, INDEX, select="SELECT * FROM weights")

BUILD_INDEX_FROM_FOLDER = build_statement(
    _FOLDER_PAGES, INDEX, select="SELECT * FROM weights"
)
