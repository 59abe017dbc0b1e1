-- uses: section_delays_by_sequence
SELECT agency, o_id, d_id, hour(entered_at)::INT AS clock_hour, count(*) AS hops,
       quantile_disc(observed_seconds, 0.5) AS p50_seconds,
       quantile_disc(observed_seconds, 0.85) AS p85_seconds,
       quantile_disc(scheduled_seconds, 0.5) AS scheduled_p50,
       p50_seconds - scheduled_p50 AS shortfall
FROM section_delays_by_sequence
WHERE observed_seconds >= 0
GROUP BY agency, o_id, d_id, clock_hour
