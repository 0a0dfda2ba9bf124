"""Reference SQL (DuckDB dialect) stating what the corpus queries return.

Each constant is a complete query over tables registered under their own
names (``papers``, ``field_labels``).  They use the literal definitions --
explicit edge bags, joins then counts, all pairs enumerated -- so they check
the shorter Spark plans independently.  ``REFERENCE_SQL`` maps query names
to them.
"""

# Distinct records, author slots, citation elements and the typed edge bag.
GRAPH_CTES = """
WITH recs AS (
  SELECT DISTINCT id, title, venue, year, authors, outCitations, topics
  FROM papers WHERE id IS NOT NULL),
slots AS (
  SELECT r.id AS paper_id, r.venue, a.ids[1] AS author_id, a.name
  FROM recs r, UNNEST(r.authors) AS t(a)
  WHERE len(a.ids) = 1 AND a.ids[1] IS NOT NULL),
cites AS (
  SELECT r.id AS src, c AS dst FROM recs r, UNNEST(r.outCitations) AS t(c)
  WHERE c IS NOT NULL),
paper_v AS (SELECT id, title AS name, 'Paper' AS type FROM recs),
author_v AS (
  SELECT author_id AS id, coalesce(min(nullif(name, '')), min(name)) AS name, 'Author' AS type
  FROM slots GROUP BY author_id),
venue_v AS (
  SELECT DISTINCT venue AS id, CAST(NULL AS VARCHAR) AS name, 'Venue' AS type
  FROM recs WHERE venue <> ''),
pairs AS (
  SELECT s.author_id AS src, t.author_id AS dst
  FROM slots s JOIN slots t ON s.paper_id = t.paper_id AND s.author_id <> t.author_id),
edges AS (
  SELECT id AS src, venue AS dst, 'PaperToVenue' AS type FROM recs WHERE venue <> ''
  UNION ALL SELECT venue, id, 'PaperToVenue' FROM recs WHERE venue <> ''
  UNION ALL SELECT paper_id, author_id, 'PaperToAuthor' FROM slots
  UNION ALL SELECT author_id, paper_id, 'PaperToAuthor' FROM slots
  UNION ALL SELECT venue, author_id, 'AuthorToVenue' FROM slots WHERE venue <> ''
  UNION ALL SELECT author_id, venue, 'AuthorToVenue' FROM slots WHERE venue <> ''
  UNION ALL SELECT src, dst, 'AuthorToAuthor' FROM pairs
  UNION ALL SELECT dst, src, 'AuthorToAuthor' FROM pairs
  UNION ALL SELECT src, dst, 'PaperToPaper' FROM cites),
degrees AS (
  SELECT id, count(*) AS degree
  FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id),
all_v AS (SELECT * FROM paper_v UNION ALL SELECT * FROM author_v UNION ALL SELECT * FROM venue_v),
pub_v AS (SELECT v.id, v.name, v.type, d.degree FROM all_v v JOIN degrees d ON v.id = d.id),
paper_cites AS (SELECT dst AS id, count(*) AS citations FROM cites GROUP BY dst)
"""


def _rank_step(prev: str) -> str:
    """One rank step from state CTE ``prev``, as the body of the next CTE."""
    return f"""
  SELECT v.id, v.name, v.type, v.degree, v.rank + coalesce(m.msg, 0.0) AS rank, v.rank AS prev_rank
  FROM {prev} v LEFT JOIN (
    SELECT e.dst AS id, sum((u.rank - u.prev_rank) / u.degree) AS msg
    FROM edges e JOIN {prev} u ON e.src = u.id GROUP BY e.dst) m ON v.id = m.id"""


def _ranked(steps: int) -> str:
    ctes = ",\ns0 AS (SELECT id, name, type, degree, 1.0::DOUBLE AS rank, 0.0::DOUBLE AS prev_rank FROM pub_v)"
    for k in range(1, steps + 1):
        ctes += f",\ns{k} AS ({_rank_step(f's{k - 1}')})"
    return GRAPH_CTES + ctes


def _topic_ctes(topic: str) -> str:
    return _ranked(1).replace(
        "FROM papers WHERE id IS NOT NULL",
        f"FROM papers WHERE id IS NOT NULL AND list_contains(topics, '{topic}')",
    )


SYMMETRIZE_EDGES = GRAPH_CTES + "SELECT src, dst FROM cites UNION ALL SELECT dst, src FROM cites"
RANK_INFLOW = GRAPH_CTES + """
SELECT e.dst AS id, sum(1.0::DOUBLE / u.degree) AS msg
FROM edges e JOIN pub_v u ON e.src = u.id
WHERE e.dst IN (SELECT id FROM pub_v) GROUP BY e.dst"""
PAPER_METADATA = "SELECT id, authors, venue FROM papers WHERE id IS NOT NULL"
AUTHOR_SLOTS = GRAPH_CTES + "SELECT paper_id, venue, author_id, name FROM slots"
CITATION_VERTICES = GRAPH_CTES + "SELECT id FROM recs"
COLLABORATION_VERTICES = GRAPH_CTES + "SELECT name, author_id AS id FROM slots WHERE name <> ''"
PAPER_VERTICES = GRAPH_CTES + "SELECT * FROM paper_v"
AUTHOR_VERTICES = GRAPH_CTES + "SELECT * FROM author_v"
VENUE_VERTICES = GRAPH_CTES + "SELECT * FROM venue_v"
ALL_VERTICES = GRAPH_CTES + "SELECT * FROM all_v"
CITATION_EDGES = GRAPH_CTES + "SELECT src, dst FROM cites"
COLLABORATION_EDGES = GRAPH_CTES + "SELECT src, dst FROM pairs"
PAPER_VENUE_EDGES = GRAPH_CTES + "SELECT * FROM edges WHERE type = 'PaperToVenue'"
PAPER_AUTHOR_EDGES = GRAPH_CTES + "SELECT * FROM edges WHERE type = 'PaperToAuthor'"
AUTHOR_VENUE_EDGES = GRAPH_CTES + "SELECT * FROM edges WHERE type = 'AuthorToVenue'"
AUTHOR_AUTHOR_EDGES = GRAPH_CTES + "SELECT * FROM edges WHERE type = 'AuthorToAuthor'"
PAPER_PAPER_EDGES = GRAPH_CTES + "SELECT * FROM edges WHERE type = 'PaperToPaper'"
PUBLICATION_EDGES = GRAPH_CTES + "SELECT * FROM edges"
PUBLICATION_DEGREES = GRAPH_CTES + "SELECT id, degree FROM degrees"
CITATION_DEGREES = GRAPH_CTES + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM cites UNION ALL SELECT dst FROM cites) GROUP BY id"""
COLLABORATION_DEGREES = GRAPH_CTES + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM pairs UNION ALL SELECT dst FROM pairs) GROUP BY id"""
PUBLICATION_VERTICES = GRAPH_CTES + "SELECT * FROM pub_v"
GRAPH_SIZE = GRAPH_CTES + """
SELECT (SELECT count(*) FROM pub_v) AS vertices, (SELECT count(*) FROM edges) AS edges"""

VERTEX_RANK = _ranked(1) + "\nSELECT * FROM s1"
VERTEX_RANK_ITERATED = _ranked(3) + "\nSELECT * FROM s3"
TOP_RANKED_PAPERS = _ranked(1) + """
SELECT id, name, rank FROM s1 WHERE type = 'Paper' ORDER BY round(rank, 6) DESC, id LIMIT 50"""
TOP_RANKED_AUTHORS = _ranked(1) + """
SELECT id, name, rank FROM s1 WHERE type = 'Author' ORDER BY round(rank, 6) DESC, id LIMIT 50"""
TOP_RANKED_VENUES = _ranked(1) + """
SELECT id, rank FROM s1 WHERE type = 'Venue' ORDER BY round(rank, 6) DESC, id LIMIT 50"""
TOP_AUTHORS_IN_DOMAIN = _topic_ctes("Machine Learning") + """
SELECT id, name, rank FROM s1 WHERE type = 'Author' ORDER BY round(rank, 6) DESC, id LIMIT 50"""
TOP_PAPERS_FOR_TOPIC = _topic_ctes("Machine Learning") + """
SELECT id, name, rank FROM s1 WHERE type = 'Paper' ORDER BY round(rank, 6) DESC, id LIMIT 50"""

MOST_CITED_PAPERS = GRAPH_CTES + """
SELECT p.id, p.name, count(*) AS citations
FROM edges e JOIN paper_v p ON e.dst = p.id WHERE e.type = 'PaperToPaper'
GROUP BY p.id, p.name ORDER BY citations DESC, p.id LIMIT 50"""
MOST_POPULAR_AUTHORS = GRAPH_CTES + """
SELECT a.id, a.name, count(*) AS papers
FROM edges e JOIN author_v a ON e.dst = a.id WHERE e.type = 'PaperToAuthor'
GROUP BY a.id, a.name ORDER BY papers DESC, a.id LIMIT 50"""
MOST_POPULAR_VENUES = GRAPH_CTES + """
SELECT venue AS name, count(*) AS papers FROM recs WHERE venue <> ''
GROUP BY venue ORDER BY papers DESC, name LIMIT 50"""
MOST_CITED_AUTHORS = GRAPH_CTES + """
SELECT a.id, a.name, count(*) AS citations
FROM cites c JOIN slots s ON c.dst = s.paper_id JOIN author_v a ON s.author_id = a.id
GROUP BY a.id, a.name ORDER BY citations DESC, a.id LIMIT 50"""
FREQUENT_COLLABORATORS = GRAPH_CTES + """,
pa AS (SELECT DISTINCT paper_id, author_id FROM slots)
SELECT x.author_id AS author_a, y.author_id AS author_b, count(*) AS papers
FROM pa x JOIN pa y ON x.paper_id = y.paper_id AND x.author_id < y.author_id
GROUP BY 1, 2 ORDER BY papers DESC, author_a, author_b LIMIT 50"""

DANGLING_CITATIONS = GRAPH_CTES + """
SELECT dst AS cited_id, count(*) AS citations, count(DISTINCT src) AS citing_papers
FROM cites WHERE dst NOT IN (SELECT id FROM recs) GROUP BY dst"""
REVERSE_CITATION_INDEX = GRAPH_CTES + """,
inc AS (SELECT dst AS id, list(DISTINCT src ORDER BY src) AS l FROM cites GROUP BY dst)
SELECT r.id, coalesce(inc.l, []) AS inCitations, CAST(len(coalesce(inc.l, [])) AS INTEGER) AS in_citation_count
FROM recs r LEFT JOIN inc ON r.id = inc.id"""
AUTHOR_H_INDEX = GRAPH_CTES + """,
pc AS (SELECT DISTINCT s.author_id, s.paper_id, coalesce(c.citations, 0) AS citations
       FROM slots s LEFT JOIN paper_cites c ON s.paper_id = c.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY citations DESC) AS r FROM pc)
SELECT author_id, count(*) AS papers, sum(citations) AS citations,
       CAST(coalesce(max(CASE WHEN citations >= r THEN r END), 0) AS INTEGER) AS h_index
FROM ranked GROUP BY author_id"""
VENUE_CITATION_IMPACT = GRAPH_CTES + """
SELECT r.venue, count(*) AS papers, sum(coalesce(c.citations, 0)) AS citations,
       sum(coalesce(c.citations, 0)) / count(*) AS mean_citations
FROM recs r LEFT JOIN paper_cites c ON r.id = c.id WHERE r.venue <> '' GROUP BY r.venue"""
CITATION_COUNT_HISTOGRAM = GRAPH_CTES + """,
pcs AS (SELECT coalesce(c.citations, 0) AS n FROM recs r LEFT JOIN paper_cites c ON r.id = c.id),
b AS (SELECT CASE WHEN n = 0 THEN 0 ELSE CAST(floor(log2(n)) AS INTEGER) + 1 END AS bucket FROM pcs)
SELECT bucket, CAST(CASE WHEN bucket = 0 THEN 0 ELSE 2 ** (bucket - 1) END AS BIGINT) AS low,
       count(*) AS papers, count(*) / (SELECT count(*) FROM recs) AS share
FROM b GROUP BY bucket"""
CITATION_LAG_BY_VENUE = GRAPH_CTES + """,
lags AS (SELECT s.venue, s.year - t.year AS lag
         FROM recs s JOIN cites c ON c.src = s.id JOIN recs t ON c.dst = t.id
         WHERE s.venue <> '' AND s.year IS NOT NULL AND t.year IS NOT NULL)
SELECT venue, count(*) AS pairs, avg(lag) AS mean_lag, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS negative_pairs
FROM lags GROUP BY venue"""
AUTHOR_SELF_CITATIONS = GRAPH_CTES + """,
pa AS (SELECT DISTINCT paper_id, author_id FROM slots),
x AS (SELECT a.author_id, c.src FROM cites c JOIN pa a ON c.dst = a.paper_id)
SELECT x.author_id, count(*) AS citations,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pa o WHERE o.paper_id = x.src AND o.author_id = x.author_id)) AS self_citations,
       self_citations / citations AS share
FROM x GROUP BY x.author_id"""
CO_CITATION_PAIRS = GRAPH_CTES + """,
refs AS (SELECT DISTINCT src, dst FROM cites)
SELECT a.dst AS paper_a, b.dst AS paper_b, count(*) AS together
FROM refs a JOIN refs b ON a.src = b.src AND a.dst < b.dst
GROUP BY 1, 2 ORDER BY together DESC, paper_a, paper_b LIMIT 100"""
BIBLIOGRAPHIC_COUPLING_PAIRS = GRAPH_CTES + """,
refs AS (SELECT DISTINCT src, dst FROM cites)
SELECT a.src AS paper_a, b.src AS paper_b, count(*) AS shared
FROM refs a JOIN refs b ON a.dst = b.dst AND a.src < b.src
GROUP BY 1, 2 ORDER BY shared DESC, paper_a, paper_b LIMIT 100"""
TOPIC_COOCCURRENCE = GRAPH_CTES + """,
pt AS (SELECT DISTINCT r.id, t AS topic FROM recs r, UNNEST(r.topics) AS u(t) WHERE t IS NOT NULL)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS papers
FROM pt a JOIN pt b ON a.id = b.id AND a.topic < b.topic GROUP BY 1, 2"""
VENUE_AUTHOR_OVERLAP = GRAPH_CTES + """,
va AS (SELECT DISTINCT venue, author_id FROM slots WHERE venue <> ''),
big AS (SELECT venue, count(*) AS n FROM va GROUP BY venue HAVING count(*) >= 20),
sh AS (SELECT x.venue AS venue_a, y.venue AS venue_b, count(*) AS shared
       FROM va x JOIN va y ON x.author_id = y.author_id AND x.venue < y.venue
       WHERE x.venue IN (SELECT venue FROM big) AND y.venue IN (SELECT venue FROM big) GROUP BY 1, 2)
SELECT sh.venue_a, sh.venue_b, sh.shared, sh.shared / (ba.n + bb.n - sh.shared) AS jaccard
FROM sh JOIN big ba ON sh.venue_a = ba.venue JOIN big bb ON sh.venue_b = bb.venue"""

VENUE_YEAR_ROLLUP = GRAPH_CTES + """,
rows AS (SELECT r.id, coalesce(r.venue, '') AS venue, r.year, s.author_id
         FROM recs r LEFT JOIN slots s ON s.paper_id = r.id)
SELECT CASE WHEN grouping(venue) = 1 THEN 'all' WHEN grouping(year) = 1 THEN 'venue' ELSE 'venue_year' END AS level,
       venue, year, count(DISTINCT id) AS papers, count(DISTINCT author_id) AS authors
FROM rows GROUP BY ROLLUP (venue, year)"""
TOPIC_YEAR_TRENDS = GRAPH_CTES + """,
ry AS (SELECT * FROM recs WHERE year IS NOT NULL),
yt AS (SELECT year, count(*) AS n FROM ry GROUP BY year),
pt AS (SELECT DISTINCT r.id, r.year, t AS topic FROM ry r, UNNEST(r.topics) AS u(t) WHERE t IS NOT NULL)
SELECT pt.topic, pt.year, count(*) AS papers, count(*) / any_value(yt.n) AS share
FROM pt JOIN yt ON pt.year = yt.year GROUP BY pt.topic, pt.year"""
AUTHOR_NAME_VARIANTS = GRAPH_CTES + """
SELECT author_id, CAST(count(DISTINCT name) AS INTEGER) AS variants,
       list(DISTINCT name ORDER BY name) FILTER (WHERE name IS NOT NULL) AS names, count(*) AS slots
FROM slots GROUP BY author_id HAVING count(DISTINCT name) >= 2"""
LABEL_CONFLICTS = """
SELECT l.paper_id, list(DISTINCT l.field ORDER BY l.field) AS fields, count(*) AS labels,
       l.paper_id IN (SELECT id FROM papers) AS in_corpus
FROM field_labels l GROUP BY l.paper_id
HAVING count(DISTINCT l.field) >= 2 OR NOT (l.paper_id IN (SELECT id FROM papers))"""
DISTINCT_COLLABORATORS = GRAPH_CTES + """,
pa AS (SELECT DISTINCT paper_id, author_id FROM slots),
pn AS (SELECT paper_id, count(*) AS k FROM pa GROUP BY paper_id),
c AS (SELECT src AS author_id, count(DISTINCT dst) AS collaborators FROM pairs GROUP BY src),
j AS (SELECT pa.author_id, count(*) AS joint_papers FROM pa JOIN pn USING (paper_id)
      WHERE pn.k >= 2 GROUP BY pa.author_id)
SELECT author_id, c.collaborators, j.joint_papers FROM c JOIN j USING (author_id)"""
VENUE_TOP_AUTHORS = GRAPH_CTES + """,
vap AS (SELECT venue, author_id, count(DISTINCT paper_id) AS papers FROM slots WHERE venue <> '' GROUP BY 1, 2)
SELECT venue, CAST(position AS INTEGER) AS position, author_id, papers FROM (
  SELECT *, row_number() OVER (PARTITION BY venue ORDER BY papers DESC, author_id) AS position FROM vap)
WHERE position <= 5"""
AUTHOR_TOP_VENUES = GRAPH_CTES + """,
vap AS (SELECT venue, author_id, count(DISTINCT paper_id) AS papers FROM slots WHERE venue <> '' GROUP BY 1, 2)
SELECT author_id, CAST(position AS INTEGER) AS position, venue, papers FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY papers DESC, venue) AS position FROM vap)
WHERE position <= 3"""
PAPER_PROFILE_TABLE = _ranked(1) + """
SELECT r.id, r.title, r.year, nullif(r.venue, '') AS venue,
  CAST((SELECT count(*) FROM slots s WHERE s.paper_id = r.id) AS INTEGER) AS author_slots,
  CAST((SELECT count(*) FROM cites c WHERE c.src = r.id) AS INTEGER) AS "references",
  CAST((SELECT count(*) FROM cites c WHERE c.src = r.id AND c.dst NOT IN (SELECT id FROM recs)) AS INTEGER) AS unknown_references,
  coalesce(pc.citations, 0) AS citations, s1.rank
FROM recs r LEFT JOIN paper_cites pc ON pc.id = r.id LEFT JOIN s1 ON s1.id = r.id AND s1.type = 'Paper'"""
AUTHOR_PROFILE_TABLE = GRAPH_CTES + """,
pa AS (SELECT DISTINCT paper_id, author_id FROM slots),
f AS (SELECT pa.author_id, r.id, r.year, r.venue, coalesce(pc.citations, 0) AS c
      FROM pa JOIN recs r ON r.id = pa.paper_id LEFT JOIN paper_cites pc ON pc.id = r.id),
co AS (SELECT src AS author_id, count(DISTINCT dst) AS n FROM pairs GROUP BY src)
SELECT f.author_id, any_value(a.name) AS name, count(*) AS papers, sum(f.c) AS citations,
  coalesce(any_value(co.n), 0) AS coauthors, count(DISTINCT f.venue) FILTER (WHERE f.venue <> '') AS venues,
  min(f.year) AS first_year, max(f.year) AS last_year
FROM f JOIN author_v a ON a.id = f.author_id LEFT JOIN co ON co.author_id = f.author_id
GROUP BY f.author_id"""

# The corpus after the revision feed: latest event per paper by (changed_at, rev_id).
MERGED_CTES = """
WITH snap AS (
  SELECT DISTINCT id, title, venue, year, authors, outCitations, topics FROM papers WHERE id IS NOT NULL),
ev AS (SELECT DISTINCT * FROM paper_revisions),
last_ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY changed_at DESC, rev_id DESC) AS rn
                 FROM ev) WHERE rn = 1),
merged AS (
  SELECT id, title, venue, year, authors, outCitations, topics FROM snap
  WHERE id NOT IN (SELECT paper_id FROM last_ev)
  UNION ALL
  SELECT paper_id, title, venue, year, authors, outCitations, topics FROM last_ev WHERE op = 'upsert')
"""
MERGE_PAPER_REVISIONS = MERGED_CTES + "SELECT * FROM merged"
STREAM_DEDUP_REVISIONS = "SELECT DISTINCT * FROM paper_revisions"
STREAM_VENUE_DAILY_EVENTS = """
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(venue, '') AS venue,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM paper_revisions) GROUP BY 1, 2"""
STREAM_CITATION_COUNTS = MERGED_CTES + """
SELECT c AS id, count(*) AS citations FROM merged m, UNNEST(m.outCitations) AS t(c)
WHERE c IN (SELECT id FROM merged) GROUP BY c"""
REFRESH_RANKS_AFTER_REVISIONS = _ranked(1).replace(
    "WITH recs AS (\n  SELECT DISTINCT id, title, venue, year, authors, outCitations, topics\n  FROM papers WHERE id IS NOT NULL)",
    MERGED_CTES.strip() + ",\nrecs AS (SELECT * FROM merged)",
) + "\nSELECT * FROM s1"

RANKING_REPORT_RUN = _ranked(1) + """,
mcp AS (SELECT p.id, p.name, count(*) AS v FROM cites c JOIN paper_v p ON c.dst = p.id GROUP BY p.id, p.name),
mpa AS (SELECT a.id, a.name, count(*) AS v FROM slots s JOIN author_v a ON s.author_id = a.id GROUP BY a.id, a.name),
mpv AS (SELECT venue AS id, count(*) AS v FROM recs WHERE venue <> '' GROUP BY venue),
mca AS (SELECT a.id, a.name, count(*) AS v
        FROM cites c JOIN slots s ON c.dst = s.paper_id JOIN author_v a ON s.author_id = a.id GROUP BY a.id, a.name),
boards AS (
  SELECT 'paper_rank' AS board, row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS position,
         id, name, rank AS value FROM s1 WHERE type = 'Paper'
  UNION ALL SELECT 'author_rank', row_number() OVER (ORDER BY round(rank, 6) DESC, id), id, name, rank
            FROM s1 WHERE type = 'Author'
  UNION ALL SELECT 'venue_rank', row_number() OVER (ORDER BY round(rank, 6) DESC, id), id, NULL, rank
            FROM s1 WHERE type = 'Venue'
  UNION ALL SELECT 'most_cited_papers', row_number() OVER (ORDER BY v DESC, id), id, name, v FROM mcp
  UNION ALL SELECT 'most_popular_authors', row_number() OVER (ORDER BY v DESC, id), id, name, v FROM mpa
  UNION ALL SELECT 'most_popular_venues', row_number() OVER (ORDER BY v DESC, id), id, NULL, v FROM mpv
  UNION ALL SELECT 'most_cited_authors', row_number() OVER (ORDER BY v DESC, id), id, name, v FROM mca)
SELECT board, CAST(position AS INTEGER) AS position, id, name, CAST(value AS DOUBLE) AS value
FROM boards WHERE position <= 50
UNION ALL SELECT 'graph_vertices', 1, NULL, NULL, CAST((SELECT count(*) FROM pub_v) AS DOUBLE)
UNION ALL SELECT 'graph_edges', 1, NULL, NULL, CAST((SELECT count(*) FROM edges) AS DOUBLE)"""

CORPUS_QUALITY_REPORT = GRAPH_CTES + """,
ids AS (SELECT id, list_filter(outCitations, lambda x: x IS NOT NULL) AS c, authors FROM recs)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM papers)),
  ('repeated_rows', (SELECT count(*) FROM papers) - (SELECT count(*) FROM recs)),
  ('null_title', (SELECT count(*) FROM recs WHERE title IS NULL)),
  ('empty_title', (SELECT count(*) FROM recs WHERE title IS NOT NULL
                   AND regexp_matches(title, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$'))),
  ('null_year', (SELECT count(*) FROM recs WHERE year IS NULL)),
  ('null_venue', (SELECT count(*) FROM recs WHERE venue IS NULL)),
  ('empty_venue', (SELECT count(*) FROM recs WHERE venue = '')),
  ('null_authors', (SELECT count(*) FROM recs WHERE authors IS NULL)),
  ('null_citations', (SELECT count(*) FROM recs WHERE outCitations IS NULL)),
  ('slots_no_id', (SELECT coalesce(sum(len(list_filter(authors, lambda a: a.ids IS NULL OR len(a.ids) = 0))), 0) FROM recs)),
  ('slots_many_ids', (SELECT coalesce(sum(len(list_filter(authors, lambda a: len(a.ids) >= 2))), 0) FROM recs)),
  ('empty_names', (SELECT coalesce(sum(len(list_filter(authors, lambda a: a.name IS NULL OR a.name = ''))), 0) FROM recs)),
  ('self_citations', (SELECT count(*) FROM cites WHERE src = dst)),
  ('unknown_citations', (SELECT count(*) FROM cites WHERE dst NOT IN (SELECT id FROM recs))),
  ('repeated_citations', (SELECT coalesce(sum(len(c) - len(list_distinct(c))), 0) FROM ids))
) AS t("check", value)"""

CITATION_REACH_K_HOPS = GRAPH_CTES + """,
links AS (SELECT DISTINCT src, dst FROM cites WHERE dst IN (SELECT id FROM recs) AND src <> dst),
seed AS (SELECT id FROM recs ORDER BY len(list_filter(outCitations, lambda x: x IS NOT NULL)) DESC NULLS LAST, id LIMIT 1),
h1 AS (SELECT DISTINCT dst AS id FROM links WHERE src IN (SELECT id FROM seed)),
h2 AS (SELECT DISTINCT l.dst AS id FROM links l JOIN h1 ON l.src = h1.id),
h3 AS (SELECT DISTINCT l.dst AS id FROM links l JOIN h2 ON l.src = h2.id)
SELECT id, CAST(min(h) AS INTEGER) AS hops
FROM (SELECT id, 1 AS h FROM h1 UNION ALL SELECT id, 2 FROM h2 UNION ALL SELECT id, 3 FROM h3)
WHERE id NOT IN (SELECT id FROM seed) GROUP BY id"""

COAUTHOR_TRIANGLES = GRAPH_CTES + """,
pa AS (SELECT DISTINCT paper_id, author_id FROM slots),
e AS (SELECT DISTINCT x.author_id AS a, y.author_id AS b
      FROM pa x JOIN pa y ON x.paper_id = y.paper_id AND x.author_id <> y.author_id),
deg AS (SELECT a, count(*) AS d FROM e GROUP BY a),
tri AS (SELECT e1.a AS v, count(*) AS t FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
        JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b GROUP BY e1.a)
SELECT deg.a AS author_id, deg.d AS neighbours, coalesce(tri.t, 0) AS triangles,
       CASE WHEN deg.d >= 2 THEN coalesce(tri.t, 0) / (deg.d * (deg.d - 1) / 2) END AS clustering
FROM deg LEFT JOIN tri ON tri.v = deg.a"""


def _components(undirected: str, nodes: str, id_name: str) -> str:
    """Connected components as the smallest reachable id, by recursive reachability."""
    return GRAPH_CTES + f""",
pa AS (SELECT DISTINCT paper_id, author_id FROM slots),
links AS (SELECT DISTINCT src, dst FROM cites WHERE dst IN (SELECT id FROM recs) AND src <> dst),
und AS ({undirected}),
nodes AS ({nodes}),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(node, comp) AS (
    SELECT id, id FROM nodes UNION SELECT u.b, r.comp FROM r JOIN und u ON r.node = u.a)
  SELECT * FROM r)),
lab AS (SELECT node, min(comp) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS size FROM lab GROUP BY component)
SELECT lab.node AS {id_name}, lab.component, sizes.size FROM lab JOIN sizes USING (component)"""


COAUTHOR_COMPONENTS = _components(
    "SELECT DISTINCT x.author_id AS a, y.author_id AS b FROM pa x JOIN pa y "
    "ON x.paper_id = y.paper_id AND x.author_id <> y.author_id",
    "SELECT DISTINCT author_id AS id FROM pa", "author_id")
CITATION_WEAK_COMPONENTS = _components(
    "SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links", "SELECT id FROM recs", "id")

RANK_COMPARISON_REPORT = _ranked(1) + """,
counts AS (
  SELECT 'most_cited_papers' AS board, id, citations AS n FROM paper_cites
  UNION ALL SELECT 'most_popular_authors', author_id, count(*) FROM slots GROUP BY author_id
  UNION ALL SELECT 'most_cited_authors', s.author_id, sum(c.citations)
    FROM slots s JOIN paper_cites c ON c.id = s.paper_id GROUP BY s.author_id
  UNION ALL SELECT 'most_popular_venues', venue, count(*) FROM recs WHERE venue <> '' GROUP BY venue),
boards(board, type) AS (VALUES ('most_cited_papers', 'Paper'), ('most_popular_authors', 'Author'),
  ('most_cited_authors', 'Author'), ('most_popular_venues', 'Venue')),
items AS (
  SELECT b.board, s.id, s.name, s.rank, CAST(coalesce(c.n, 0) AS BIGINT) AS count
  FROM s1 s JOIN boards b ON b.type = s.type LEFT JOIN counts c ON c.board = b.board AND c.id = s.id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY board ORDER BY count DESC, id) AS count_position,
    row_number() OVER (PARTITION BY board ORDER BY round(rank, 6) DESC, id) AS rank_position
  FROM items)
SELECT * FROM placed WHERE count_position <= 50 OR rank_position <= 50"""

REVIEWER_SUGGESTIONS = GRAPH_CTES + """,
own AS (SELECT DISTINCT paper_id, author_id FROM slots),
candidates AS (
  SELECT c.src AS paper_id, o.author_id, count(DISTINCT c.dst) AS cited_papers
  FROM cites c JOIN own o ON o.paper_id = c.dst GROUP BY c.src, o.author_id),
colleagues AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM own a JOIN own b USING (paper_id)),
barred AS (SELECT DISTINCT o.paper_id, c.x AS author_id FROM own o JOIN colleagues c ON c.y = o.author_id)
SELECT paper_id, author_id, cited_papers,
  row_number() OVER (PARTITION BY paper_id ORDER BY cited_papers DESC, author_id) AS position
FROM candidates ANTI JOIN barred USING (paper_id, author_id) QUALIFY position <= 5"""

PAPER_HISTORY_TABLE = """
WITH events AS (
  SELECT paper_id AS id, changed_at AS valid_from, op, title, venue, year, authors, outCitations, topics
  FROM paper_revisions
  QUALIFY row_number() OVER (PARTITION BY paper_id, changed_at ORDER BY rev_id DESC) = 1),
versions AS (
  SELECT DISTINCT id, NULL AS valid_from, 'upsert' AS op, title, venue, year, authors, outCitations, topics
  FROM papers WHERE id IS NOT NULL
  UNION ALL SELECT * FROM events),
timed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
SELECT * EXCLUDE (op) FROM timed WHERE op <> 'delete'"""

VENUE_IMPACT_FACTOR = GRAPH_CTES + """,
years AS (SELECT DISTINCT year AS y FROM recs WHERE year IS NOT NULL),
items AS (SELECT r.id, r.venue, y FROM recs r JOIN years ON r.year IN (y - 1, y - 2) WHERE r.venue <> ''),
cited AS (SELECT r.year AS y, c.dst AS id, count(*) AS n FROM cites c JOIN recs r ON r.id = c.src GROUP BY ALL)
SELECT venue, y AS year, count(*) AS items, CAST(coalesce(sum(n), 0) AS BIGINT) AS citations,
  coalesce(sum(n), 0) / count(*) AS impact
FROM items LEFT JOIN cited USING (id, y) GROUP BY venue, y"""

TOPIC_CITATION_FLOW = GRAPH_CTES + """,
tagged AS (SELECT DISTINCT r.id, t FROM recs r, UNNEST(r.topics) AS u(t) WHERE t IS NOT NULL)
SELECT a.t AS citing_topic, b.t AS cited_topic, count(*) AS citations
FROM cites c JOIN tagged a ON a.id = c.src JOIN tagged b ON b.id = c.dst GROUP BY ALL"""

STREAM_WITHDRAWAL_ALERTS = """
WITH events AS (SELECT DISTINCT rev_id, paper_id, op, changed_at FROM paper_revisions),
ordered AS (
    SELECT *, lag(op) OVER (PARTITION BY paper_id ORDER BY changed_at, rev_id) AS before FROM events)
SELECT rev_id, paper_id, changed_at AS withdrawn_at
FROM ordered d
WHERE op = 'delete'
  AND (before = 'upsert' OR (before IS NULL AND paper_id IN (SELECT id FROM papers WHERE id IS NOT NULL)))
  AND NOT EXISTS (
    SELECT 1 FROM events u
    WHERE u.paper_id = d.paper_id AND u.op = 'upsert' AND u.changed_at <= d.changed_at + INTERVAL 30 DAY
      AND (u.changed_at > d.changed_at OR (u.changed_at = d.changed_at AND u.rev_id > d.rev_id)))
  AND changed_at + INTERVAL 30 DAY <= (SELECT max(changed_at) FROM events)
"""

MISSING_REFERENCES = """
WITH recs AS (SELECT DISTINCT id, outCitations FROM papers WHERE id IS NOT NULL),
cites AS (SELECT DISTINCT id, c FROM (SELECT id, unnest(outCitations) AS c FROM recs) WHERE c IN (SELECT id FROM recs)),
found AS (
  SELECT a.id AS paper_id, b.c AS suggested_id, count(*) AS cited_by
  FROM cites a JOIN cites b ON b.id = a.c
  WHERE b.c <> a.id AND NOT EXISTS (SELECT 1 FROM cites own WHERE own.id = a.id AND own.c = b.c)
  GROUP BY ALL HAVING count(*) >= 2)
SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY cited_by DESC, suggested_id) AS INT) AS position,
  suggested_id, cited_by
FROM found QUALIFY position <= 10
"""

REFERENCE_SQL = {
    "missing_references": MISSING_REFERENCES,
    "rank_comparison_report": RANK_COMPARISON_REPORT,
    "reviewer_suggestions": REVIEWER_SUGGESTIONS,
    "paper_history_table": PAPER_HISTORY_TABLE,
    "venue_impact_factor": VENUE_IMPACT_FACTOR,
    "topic_citation_flow": TOPIC_CITATION_FLOW,
    "paper_metadata": PAPER_METADATA,
    "symmetrize_edges": SYMMETRIZE_EDGES,
    "rank_inflow": RANK_INFLOW,
    "author_slots": AUTHOR_SLOTS,
    "citation_vertices": CITATION_VERTICES,
    "collaboration_vertices": COLLABORATION_VERTICES,
    "paper_vertices": PAPER_VERTICES,
    "author_vertices": AUTHOR_VERTICES,
    "venue_vertices": VENUE_VERTICES,
    "all_vertices": ALL_VERTICES,
    "citation_edges": CITATION_EDGES,
    "collaboration_edges": COLLABORATION_EDGES,
    "paper_venue_edges": PAPER_VENUE_EDGES,
    "paper_author_edges": PAPER_AUTHOR_EDGES,
    "author_venue_edges": AUTHOR_VENUE_EDGES,
    "author_author_edges": AUTHOR_AUTHOR_EDGES,
    "paper_paper_edges": PAPER_PAPER_EDGES,
    "publication_edges": PUBLICATION_EDGES,
    "publication_degrees": PUBLICATION_DEGREES,
    "citation_degrees": CITATION_DEGREES,
    "collaboration_degrees": COLLABORATION_DEGREES,
    "publication_vertices": PUBLICATION_VERTICES,
    "graph_size": GRAPH_SIZE,
    "citation_graph_build": CITATION_EDGES,
    "collaboration_graph_build": COLLABORATION_EDGES,
    "publication_graph_build": PUBLICATION_EDGES,
    "vertex_rank": VERTEX_RANK,
    "vertex_rank_iterated": VERTEX_RANK_ITERATED,
    "top_ranked_papers": TOP_RANKED_PAPERS,
    "top_ranked_authors": TOP_RANKED_AUTHORS,
    "top_ranked_venues": TOP_RANKED_VENUES,
    "top_authors_in_domain": TOP_AUTHORS_IN_DOMAIN,
    "top_papers_for_topic": TOP_PAPERS_FOR_TOPIC,
    "most_cited_papers": MOST_CITED_PAPERS,
    "most_popular_authors": MOST_POPULAR_AUTHORS,
    "most_popular_venues": MOST_POPULAR_VENUES,
    "most_cited_authors": MOST_CITED_AUTHORS,
    "frequent_collaborators": FREQUENT_COLLABORATORS,
    "dangling_citations": DANGLING_CITATIONS,
    "reverse_citation_index": REVERSE_CITATION_INDEX,
    "author_h_index": AUTHOR_H_INDEX,
    "venue_citation_impact": VENUE_CITATION_IMPACT,
    "citation_count_histogram": CITATION_COUNT_HISTOGRAM,
    "citation_lag_by_venue": CITATION_LAG_BY_VENUE,
    "author_self_citations": AUTHOR_SELF_CITATIONS,
    "co_citation_pairs": CO_CITATION_PAIRS,
    "bibliographic_coupling_pairs": BIBLIOGRAPHIC_COUPLING_PAIRS,
    "topic_cooccurrence": TOPIC_COOCCURRENCE,
    "venue_author_overlap": VENUE_AUTHOR_OVERLAP,
    "venue_year_rollup": VENUE_YEAR_ROLLUP,
    "topic_year_trends": TOPIC_YEAR_TRENDS,
    "author_name_variants": AUTHOR_NAME_VARIANTS,
    "label_conflicts": LABEL_CONFLICTS,
    "distinct_collaborators": DISTINCT_COLLABORATORS,
    "venue_top_authors": VENUE_TOP_AUTHORS,
    "author_top_venues": AUTHOR_TOP_VENUES,
    "paper_profile_table": PAPER_PROFILE_TABLE,
    "author_profile_table": AUTHOR_PROFILE_TABLE,
    "merge_paper_revisions": MERGE_PAPER_REVISIONS,
    "stream_revisions_upsert": MERGE_PAPER_REVISIONS,
    "stream_dedup_revisions": STREAM_DEDUP_REVISIONS,
    "stream_venue_daily_events": STREAM_VENUE_DAILY_EVENTS,
    "stream_citation_counts": STREAM_CITATION_COUNTS,
    "stream_withdrawal_alerts": STREAM_WITHDRAWAL_ALERTS,
    "refresh_ranks_after_revisions": REFRESH_RANKS_AFTER_REVISIONS,
    "ranking_report_run": RANKING_REPORT_RUN,
    "corpus_quality_report": CORPUS_QUALITY_REPORT,
    "citation_reach_k_hops": CITATION_REACH_K_HOPS,
    "coauthor_triangles": COAUTHOR_TRIANGLES,
    "coauthor_components": COAUTHOR_COMPONENTS,
    "citation_weak_components": CITATION_WEAK_COMPONENTS,
}
