"""Plain SQL, in DuckDB's dialect, for the corpus queries whose result SQL can state.

It lists every window and compares every pair, so it suits small tables only. The tests hold the
queries against it.
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), matches AS (
    SELECT doc.doc_id, item.item_id, doc.place, doc.width, doc.place - item.place AS shift,
           doc.place - row_number() OVER (
               PARTITION BY doc.doc_id, item.item_id, shift ORDER BY doc.place) AS stretch
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
), stretches AS (
    SELECT doc_id, item_id, range(min(place), max(place + width)) AS places
    FROM matches GROUP BY doc_id, item_id, shift, stretch
), found AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS hits, max(len(places)) AS longest,
           list_sort(list(DISTINCT item_id)) AS items
    FROM stretches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

# The query may name any one of the `linked_ids`.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reachable WHERE doc_id = d.doc_id) AS component_id,
       (SELECT list(other) FROM links WHERE doc_id = d.doc_id) AS linked_ids
FROM documents d
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic,
           if(len(words) < 100, 'A', '')
           || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || unnest([f FOR f IN ['A', 'B', 'C', 'D', 'E'] IF f NOT IN filter_order])
    FROM orders
), steps AS (
    SELECT filter_order, unnest(range(1, 6))::INTEGER AS step
    FROM orders WHERE length(filter_order) = 5
), played AS (
    SELECT *, filter_order[step] IN failed AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM verdicts, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = filter_order[step]) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM played
GROUP BY part, filter_order, step
"""

_ASSIGN_CLUSTERS_CTE = """, assigned{n} AS (
    SELECT vec_id, point, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i])
                     FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_CTE = """, centroids{next} AS (
    SELECT cluster, coalesce(
        [floor(list_sum([member[i] FOR member IN members]) / len(members))::BIGINT
         FOR i IN range(1, len(members[1]) + 1)], centroid) AS centroid
    FROM centroids{n}
    LEFT JOIN (SELECT cluster, list(point) AS members FROM assigned{n} GROUP BY ALL) USING (cluster)
)"""
CENTROID_CLUSTERS_SQL = f"""
WITH points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster,
           point AS centroid
    FROM points QUALIFY cluster < 16
){"".join((_ASSIGN_CLUSTERS_CTE + _UPDATE_CENTROIDS_CTE).format(n=n, next=n + 1) for n in range(3))}{_ASSIGN_CLUSTERS_CTE.format(n=3)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned3
"""
