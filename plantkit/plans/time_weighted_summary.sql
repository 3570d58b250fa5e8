-- Brute force: every usable sample holds until the tag's next sample, split into ten-minute buckets.
WITH s AS (
    SELECT tag, epoch_us(ts) AS t, value, received_at, reading_id
    FROM sensor_readings
    WHERE value IS NOT NULL AND NOT isnan(value) AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), w AS (
    SELECT tag, t, value FROM (
        SELECT *, row_number() OVER (PARTITION BY tag, t ORDER BY received_at DESC, reading_id DESC) AS rn FROM s
    ) WHERE rn = 1
), b AS (
    SELECT epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') AS st,
           epoch_us(TIMESTAMPTZ '2024-10-01 00:00:00+00') AS en,
           600000000 AS ev
), seg AS (
    SELECT tag, value, greatest(t, st) AS a,
           least(coalesce(lead(t) OVER (PARTITION BY tag ORDER BY t), en), en) AS b, st, ev
    FROM w, b
), pieces AS (
    SELECT tag, value, a, b, st, ev, unnest(range((a - st) // ev, (b - 1 - st) // ev + 1)) AS k
    FROM seg WHERE b > a
), agg AS (
    SELECT tag, k, st, ev,
           sum(value * (least(b, st + (k + 1) * ev) - greatest(a, st + k * ev))) AS vw,
           sum(least(b, st + (k + 1) * ev) - greatest(a, st + k * ev)) AS wt,
           min(value) AS minimum, max(value) AS maximum
    FROM pieces GROUP BY tag, k, st, ev
)
SELECT tag, make_timestamp(st + k * ev) AS bucket_start,
       least(greatest(vw / wt, minimum), maximum) AS average, minimum, maximum
FROM agg
