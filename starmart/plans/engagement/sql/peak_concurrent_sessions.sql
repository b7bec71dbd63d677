WITH spans AS (
    SELECT DISTINCT play_session_id, start_instant AS opens,
           start_instant + to_microseconds(micros_long) AS closes
    FROM sessions WHERE play_session_id IS NOT NULL AND micros_long > 0
), moments AS (
    SELECT moment, count(*) AS running, count(*) FILTER (opens = moment) AS started
    FROM (SELECT DISTINCT opens AS moment FROM spans) JOIN spans ON opens <= moment AND moment < closes
    GROUP BY moment
)
SELECT moment::DATE AS day, sum(started)::BIGINT AS started, max(running) AS peak,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM moments GROUP BY day
