"""Reference implementations of the corpus queries in DuckDB SQL, used to check results in tests."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = _ASCII_LOWER.format(_TEXT)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

LINE_DEDUP = f"""
with split as (select doc_id, string_split({_TEXT}, chr(10)) as lines from documents),
lines as (
    select *, {_ASCII_LOWER.format(_STRIPPED_LINE)} as key
    from (select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as place from split)
),
scored as (
    select *, key != '' and count(distinct doc_id) over (partition by key) >= 10 as dropped
    from lines
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not dropped), ''))
        as kept_sha256
from scored group by doc_id
"""

SUBSTRING_DEDUP = f"""
with split as (select doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) as words from documents),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
windows as (
    select doc_id, place, string_agg(word, ' ') over ahead as phrase from words
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
    qualify count(*) over ahead = 13
),
repeats as (from windows qualify doc_id > min(doc_id) over (partition by phrase)),
covered as (select doc_id, unnest(range(place, place + 13)) as place from repeats),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as kept_text
    from words anti join covered using (doc_id, place) group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept_text, '')) as kept_sha256
from split left join kept using (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive split as (
    select doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) as words from documents
),
words as (
    select doc_id, len(words) as n_words, unnest(words) as word,
        generate_subscripts(words, 1) as place
    from split
),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle from words
    window ahead as (partition by doc_id order by place rows between current row and 3 following)
    qualify place = 1 or place + 3 <= n_words
),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle) group by all
),
links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach(doc_id, reached) as (
    select doc_id, doc_id from documents
    union select doc_id, other from reach join links on reached = one
)
select doc_id, n_shingles, min(reached) as component_id
from sizes join reach using (doc_id) group by all
"""

BENCHMARK_CONTAMINATION = f"""
with items as (
    select item_id, regexp_extract_all({_LOWER_TEXT}, {_BARE_WORD_PATTERN}) as words from benchmark
),
windows as (
    select item_id, words[place:place + 9] as phrase
    from (select *, unnest(range(1, greatest(len(words) - 8, 2))) as place from items)
    where len(words) > 0
),
split as (select doc_id, regexp_extract_all({_LOWER_TEXT}, {_BARE_WORD_PATTERN}) as words from documents),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
runs as (
    select doc_id, place, list(word) over ahead as run from words
    window ahead as (partition by doc_id order by place rows between current row and 9 following)
),
phrases as (
    select doc_id, place, run[1:n] as phrase
    from runs join (select distinct len(phrase) as n from windows) on n <= len(run)
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(place, place + len(phrase))) as hit
    from phrases join windows using (phrase)
)
select doc_id, n_words, count(distinct hit) as n_hit, count(distinct item) as n_items,
    sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256,
    count(hit) > 0 as contaminated
from (select doc_id, len(words) as n_words from split) left join hits using (doc_id)
group by doc_id, n_words
"""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, [floor(1024 * x::double) for x in embedding] as vector from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
),
scores as (
    select q.vec_id as query_id, v.vec_id, list_inner_product(q.vector, v.vector)::bigint as score
    from vectors q join vectors v on q.vec_id != v.vec_id where q.vec_id % 100 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int
    as rank, vec_id, score
from scores qualify rank <= 10
"""
