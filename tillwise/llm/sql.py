"""DuckDB reference queries for jobs that can be fully expressed in SQL. Tests compare job output against them."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
with recursive worded as (
    select doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from worded where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from worded left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as src, b.doc_id as dst, count(*) as common
    from shingles a join shingles b using (shingle) group by all
), links as (
    select src, dst from shared join sizes a on a.doc_id = src join sizes b on b.doc_id = dst
    where 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) as (
    select doc_id, doc_id from sizes union select doc_id, dst from reached join links on other = src
)
select doc_id, n_shingles, min(other) as component_id, min(other) = doc_id as kept
from sizes join reached using (doc_id) group by doc_id, n_shingles
"""

_NORMALISED_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
with docs as (
    select doc_id, {_NORMALISED_WORDS_EXPR} as words from documents
), items as (
    select item_id::varchar as item_id, {_NORMALISED_WORDS_EXPR} as words, least(len(words), 13) as width from benchmark
), item_windows as (
    select item_id, unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) run
    from items where width > 0
), doc_windows as (
    select doc_id, width, unnest(range(1, len(words) - width + 2)) as start,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from docs join (select distinct width from items) on width between 1 and len(words)
), hits as (
    select doc_id, count(distinct word) as n_hit, list_sort(list_distinct(list(item_id))) as item_ids
    from (select *, unnest(range(start, start + width)) as word from doc_windows join item_windows using (run))
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hits.n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from docs left join hits using (doc_id)
"""
