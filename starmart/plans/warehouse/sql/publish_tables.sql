WITH row_measures(table_name, cells, text) AS (
    SELECT 'dim_date', [*COLUMNS(*)], '' FROM (SELECT COLUMNS(*)::TEXT FROM dim_date)
    UNION ALL SELECT 'dim_channel', [*COLUMNS(*)], concat(channel_code, channel_name)
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_channel)
    UNION ALL SELECT 'dim_status', [*COLUMNS(*)], concat(status_code, status_name)
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_status)
    UNION ALL SELECT 'dim_plan', [*COLUMNS(*)], concat(*COLUMNS('frequency'))
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_plan)
    UNION ALL SELECT 'dim_user', [*COLUMNS(*)], concat(*COLUMNS('name|email'))
    FROM (SELECT COLUMNS(*)::TEXT FROM dim_user)
    UNION ALL SELECT 'fact_play_session', [*COLUMNS(*)], concat(channel_code, status_code)
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_play_session)
    UNION ALL SELECT 'fact_subscription', [*COLUMNS(*)], ''
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_subscription)
    UNION ALL SELECT 'fact_payments', [*COLUMNS(*)], concat(*COLUMNS('frequency'))
    FROM (SELECT COLUMNS(*)::TEXT FROM fact_payments)
)
SELECT table_name, format, count(*) AS row_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells, sum(length(text))::BIGINT AS text_chars
FROM row_measures, (VALUES ('parquet'), ('csv')) formats(format)
GROUP BY ALL
