WITH RECURSIVE ranked AS (
    SELECT title, from_date, row_number() OVER by_key AS n, rank() OVER by_key AS first,
           count(*) OVER by_key AS last, count(*) OVER () AS total
    FROM titles_src
    WINDOW by_key AS (ORDER BY title, from_date)),
sized AS (SELECT *, greatest(1000, max(last - first + 2) OVER ()) AS chunk_size FROM ranked),
steps AS (
    SELECT s.n AS start, e.first AS next, e.last = e.total AS final, s.chunk_size,
           s.title AS lower_title, s.from_date AS lower_date, e.title AS upper_title,
           e.from_date AS upper_date, e.last - s.n + 1 AS row_count
    FROM sized s JOIN ranked e ON e.n = least(s.n + s.chunk_size - 1, s.total)
    WHERE s.n = s.first),
rounds AS (
    SELECT 1::BIGINT AS round_no, * FROM steps WHERE start = 1
    UNION ALL
    SELECT round_no + 1, steps.* FROM rounds JOIN steps ON steps.start = rounds.next
    WHERE NOT rounds.final)
SELECT * EXCLUDE (start, next, final) FROM rounds
