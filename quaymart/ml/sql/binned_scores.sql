-- Every usable test score with its equal-count bin.
WITH sorted AS (
    SELECT candidate_id, list(score ORDER BY score) AS xs, least(5, count(DISTINCT score)) AS q
    FROM usable_scores WHERE dataset = 'test' GROUP BY 1
), edges AS (
    SELECT DISTINCT candidate_id,
           xs[p // q + 1] + (xs[(p + q - 1) // q + 1] - xs[p // q + 1]) * (p % q / q) AS edge
    FROM (SELECT *, (len(xs) - 1) * unnest(range(q + 1)) AS p FROM sorted)
), bins AS (
    SELECT candidate_id, (row_number() OVER upwards)::INT AS bin_no, edge AS lower_edge,
           coalesce(lead(edge) OVER upwards, edge) AS upper_edge
    FROM edges
    WINDOW upwards AS (PARTITION BY candidate_id ORDER BY edge)
)
SELECT * FROM usable_scores JOIN bins USING (candidate_id)
WHERE dataset = 'test' AND (score > lower_edge OR bin_no = 1) AND score <= upper_edge
