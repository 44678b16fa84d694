"""Reference implementations of the reports as plain DuckDB queries over the corpus tables."""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, row_no, least(len(words), 13) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
), widths AS (
    SELECT list(DISTINCT width) AS in_use FROM placed WHERE is_item
), tried AS (
    SELECT id, place, ahead, unnest((SELECT in_use FROM widths)) AS width
    FROM onward WHERE NOT is_item
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM tried doc JOIN onward item ON doc.ahead[:doc.width] = item.ahead AND doc.width = item.width
    WHERE item.is_item AND len(item.ahead) = item.width
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

TOP_COLLOCATIONS = r"""
WITH stretches AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS stretch
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(stretch, '[^\x20\x09]+') AS words FROM stretches
), placed AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM split
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM placed)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
           array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.head
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
), totals AS (
    SELECT lang, count(*) AS n FROM placed GROUP BY lang
)
SELECT s.lang,
       row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, s.phrase) AS rank,
       s.phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
ANTI JOIN inside i ON i.lang = s.lang AND i.phrase = s.phrase AND 100 * longer >= 50 * a
QUALIFY rank <= 2000
"""

TRAINING_TRIPLES = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same_label,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

FORMATTED_CONVERSATIONS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained,
           sum(length('<|im_start|>' || role || text || '<|im_end|>') + 2
               + len(regexp_extract_all(text, '<\\*\|'))) AS formatted_chars,
           string_agg(if(role IN ('system', 'user', 'assistant', 'tool'), role[1], '?'), ''
                      ORDER BY turn, role, text) AS initials
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars,
       regexp_full_match(initials, 's?(u(a(u|t+))*a?)?') AS valid,
       regexp_full_match(initials, 's?u(a(u|t+))*a') AS complete
FROM joined
"""
