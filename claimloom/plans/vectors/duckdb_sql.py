"""DuckDB SQL equivalents of the vector queries."""

# Shared CTEs: `vectors` (embeddings with only finite values) and `elements` (one row per vector and position).
VECTOR_CTES = """
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS size FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
elements AS (SELECT vec_id, label, size, unnest(range(size))::INTEGER AS pos, unnest(vector) AS element FROM vectors)
"""

VECTOR_ARITHMETIC = f"""
WITH {VECTOR_CTES},
partners AS (SELECT vec_id, min(vec_id) OVER (PARTITION BY label) AS partner_id FROM vectors)
SELECT e.vec_id, e.pos, 2 * e.element AS doubled, e.element + p.element AS summed
FROM elements e JOIN partners USING (vec_id) LEFT JOIN elements p ON p.vec_id = partner_id AND p.pos = e.pos
"""

LARGE_MATRIX_PRODUCT = f"""
WITH {VECTOR_CTES}
SELECT a.pos AS row_no, b.pos AS col_no, sum(a.element * b.element) AS element
FROM elements a JOIN elements b USING (vec_id) GROUP BY ALL
"""
