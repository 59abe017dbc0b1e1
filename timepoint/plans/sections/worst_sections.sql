-- uses: section_delays
SELECT agency,
       (row_number() OVER (PARTITION BY agency ORDER BY sum(delay) DESC, o_id, d_id))::INT AS rank_no,
       o_id, d_id, count(*) AS hops, sum(delay)::BIGINT AS total_delay, avg(delay) AS mean_delay
FROM section_delays
WHERE delay BETWEEN -3600 AND 3600
GROUP BY agency, o_id, d_id
QUALIFY rank_no <= 10
