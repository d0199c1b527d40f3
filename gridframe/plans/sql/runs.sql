-- The three sample runs. The statements named run_* work out each of them.
SELECT run, as_of, timezone('America/Chicago', timezone('UTC', as_of))::DATE AS local_today,
       (as_of - INTERVAL 5 HOUR)::DATE AS today
FROM (VALUES ('night_before', TIMESTAMP '2025-11-03 05:30:00'),
             ('usual', TIMESTAMP '2025-11-03 20:30:00'),
             ('day_after', TIMESTAMP '2025-11-04 20:30:00')) AS instants (run, as_of)
