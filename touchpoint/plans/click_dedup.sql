SELECT click_id, user_id, source, user_agent, ip_address, click_timestamp, ingested_at
FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) = 1
