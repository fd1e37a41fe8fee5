"""DuckDB SQL reference implementations of selected corpus queries, over views named after the tables.

These queries define the expected results and are not designed to scale. Tests validate the Spark code against them.
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, partner
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles, min(target) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY sizes.doc_id, n_shingles
"""

WORD_OCCURRENCES = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

# Expects an ``occurrences`` table with a ``word`` column. Two words are neighbors if they match after masking the same
# position in both (substitution), or if deleting one letter from one gives the other.
VARIANTS_OF_OCCURRENCES = """
WITH RECURSIVE vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), gaps AS MATERIALIZED (
    SELECT word, word[:place - 1] AS head, word[place + 1:] AS tail
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM vocabulary)
), shortened AS MATERIALIZED (
    SELECT word, head || tail AS other FROM gaps WHERE head || tail IN (SELECT word FROM vocabulary)
), near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (head, tail) WHERE a.word != b.word
    UNION SELECT word, other FROM shortened
    UNION SELECT other, word FROM shortened
), neighbours AS (
    SELECT own.word, own.n, count(other) AS n_near, first(other ORDER BY met.n DESC, other) AS best, max(met.n) AS most
    FROM vocabulary own LEFT JOIN near USING (word) LEFT JOIN vocabulary met ON met.word = other GROUP BY ALL
), forms AS MATERIALIZED (
    SELECT *, if(most >= 5 * n, best, NULL) AS form, if(most >= 5 * n, most, NULL) AS form_n FROM neighbours
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON roots.word = form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS = f"WITH occurrences AS ({WORD_OCCURRENCES}) SELECT * FROM ({VARIANTS_OF_OCCURRENCES})"

CONVERSATION_PATHS = """
SELECT conv_id, list(struct_pack(role, text) ORDER BY turn NULLS FIRST, role, text) AS turns
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
GROUP BY conv_id
"""

# Expects a ``paths`` table with ``conv_id`` and ``turns`` columns.
NODES_OF_PATHS = """
WITH nodes AS MATERIALIZED (
    SELECT turns[:depth] AS node, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)), '')) AS ends_sha256
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths) GROUP BY ALL
), described AS MATERIALIZED (
    SELECT *, (n_convs - 1) * coalesce(length(node[depth].text), 0) AS saved,
        (SELECT count(*) FROM nodes child WHERE child.depth > 0 AND child.node[:-2] = own.node) AS n_children,
        (SELECT conv_id FROM nodes parent WHERE own.depth > 0 AND parent.node = own.node[:-2]) AS parent_conv_id
    FROM nodes own
), subtrees AS (
    SELECT node[:above] AS node, count_if(n_children = 0)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM described) GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
FROM described JOIN subtrees USING (node)
"""

CONVERSATION_PREFIXES = (
    f"WITH paths AS ({CONVERSATION_PATHS}) SELECT * FROM ({NODES_OF_PATHS})"
)
