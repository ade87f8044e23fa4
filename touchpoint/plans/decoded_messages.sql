-- Both topics decoded under the declared field types; shared CTEs (see sqlref.py).
msg_valid AS (
    SELECT * FROM raw_messages
    WHERE topic IN ('clicks', 'checkouts') AND value IS NOT NULL AND json_valid(value)
),
msg_typed AS (
    SELECT topic, topic_partition, topic_offset, value, broker_timestamp, json_type(value) AS t_root,
           json_type(value, '$.click_id') AS t_click_id,
           json_type(value, '$.user_id') AS t_user_id,
           json_type(value, '$.source') AS t_source,
           json_type(value, '$.user_agent') AS t_user_agent,
           json_type(value, '$.ip_address') AS t_ip_address,
           json_type(value, '$.click_timestamp') AS t_click_timestamp,
           json_type(value, '$.checkout_id') AS t_checkout_id,
           json_type(value, '$.product_id') AS t_product_id,
           json_type(value, '$.quantity') AS t_quantity,
           json_type(value, '$.shipping_cost') AS t_shipping_cost,
           json_type(value, '$.discount') AS t_discount,
           json_type(value, '$.payment_method') AS t_payment_method,
           json_type(value, '$.payment_status') AS t_payment_status,
           json_type(value, '$.payment_description') AS t_payment_description,
           json_type(value, '$.shipping_address') AS t_shipping_address,
           json_type(value, '$.checkout_timestamp') AS t_checkout_timestamp
    FROM msg_valid
),
msg_clicks AS (
    SELECT topic_partition, topic_offset, CASE WHEN t_click_id = 'VARCHAR' THEN json_extract_string(value, '$.click_id') END AS click_id, CASE WHEN t_user_id = 'VARCHAR' THEN json_extract_string(value, '$.user_id') END AS user_id, CASE WHEN t_source = 'VARCHAR' THEN json_extract_string(value, '$.source') END AS source, CASE WHEN t_user_agent = 'VARCHAR' THEN json_extract_string(value, '$.user_agent') END AS user_agent, CASE WHEN t_ip_address = 'VARCHAR' THEN json_extract_string(value, '$.ip_address') END AS ip_address, CASE WHEN t_click_timestamp = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, '$.click_timestamp') AS TIMESTAMP) END AS click_timestamp, broker_timestamp
    FROM msg_typed WHERE topic = 'clicks' AND t_root = 'OBJECT'
      AND ((t_click_id IS NULL OR t_click_id = 'NULL') OR t_click_id = 'VARCHAR')
      AND ((t_user_id IS NULL OR t_user_id = 'NULL') OR t_user_id = 'VARCHAR')
      AND ((t_source IS NULL OR t_source = 'NULL') OR t_source = 'VARCHAR')
      AND ((t_user_agent IS NULL OR t_user_agent = 'NULL') OR t_user_agent = 'VARCHAR')
      AND ((t_ip_address IS NULL OR t_ip_address = 'NULL') OR t_ip_address = 'VARCHAR')
      AND ((t_click_timestamp IS NULL OR t_click_timestamp = 'NULL') OR (t_click_timestamp = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.click_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') AND TRY_CAST(json_extract_string(value, '$.click_timestamp') AS TIMESTAMP) IS NOT NULL))
),
msg_checkouts AS (
    SELECT topic_partition, topic_offset, CASE WHEN t_checkout_id = 'VARCHAR' THEN json_extract_string(value, '$.checkout_id') END AS checkout_id, CASE WHEN t_user_id = 'VARCHAR' THEN json_extract_string(value, '$.user_id') END AS user_id, CASE WHEN t_product_id = 'VARCHAR' THEN json_extract_string(value, '$.product_id') END AS product_id, CASE WHEN t_quantity IS NOT NULL AND t_quantity <> 'NULL' THEN TRY_CAST(json_extract_string(value, '$.quantity') AS INTEGER) END AS quantity, CASE WHEN t_shipping_cost IS NOT NULL AND t_shipping_cost <> 'NULL' THEN CAST(round(TRY_CAST(json_extract_string(value, '$.shipping_cost') AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) END AS shipping_cost, CASE WHEN t_discount IS NOT NULL AND t_discount <> 'NULL' THEN CAST(round(TRY_CAST(json_extract_string(value, '$.discount') AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) END AS discount, CASE WHEN t_payment_method = 'VARCHAR' THEN json_extract_string(value, '$.payment_method') END AS payment_method, CASE WHEN t_payment_status = 'VARCHAR' THEN json_extract_string(value, '$.payment_status') END AS payment_status, CASE WHEN t_payment_description = 'VARCHAR' THEN json_extract_string(value, '$.payment_description') END AS payment_description, CASE WHEN t_shipping_address = 'VARCHAR' THEN json_extract_string(value, '$.shipping_address') END AS shipping_address, CASE WHEN t_checkout_timestamp = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, '$.checkout_timestamp') AS TIMESTAMP) END AS checkout_timestamp, broker_timestamp
    FROM msg_typed WHERE topic = 'checkouts' AND t_root = 'OBJECT'
      AND ((t_checkout_id IS NULL OR t_checkout_id = 'NULL') OR t_checkout_id = 'VARCHAR')
      AND ((t_user_id IS NULL OR t_user_id = 'NULL') OR t_user_id = 'VARCHAR')
      AND ((t_product_id IS NULL OR t_product_id = 'NULL') OR t_product_id = 'VARCHAR')
      AND ((t_quantity IS NULL OR t_quantity = 'NULL') OR (t_quantity IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(value, '$.quantity') AS INTEGER) IS NOT NULL) OR (t_quantity = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.quantity'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.quantity') AS INTEGER) IS NOT NULL))
      AND ((t_shipping_cost IS NULL OR t_shipping_cost = 'NULL') OR (t_shipping_cost IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(round(TRY_CAST(json_extract_string(value, '$.shipping_cost') AS DECIMAL(38,18)), 2)) <= 9999.99))
      AND ((t_discount IS NULL OR t_discount = 'NULL') OR (t_discount IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(round(TRY_CAST(json_extract_string(value, '$.discount') AS DECIMAL(38,18)), 2)) <= 9999.99))
      AND ((t_payment_method IS NULL OR t_payment_method = 'NULL') OR t_payment_method = 'VARCHAR')
      AND ((t_payment_status IS NULL OR t_payment_status = 'NULL') OR t_payment_status = 'VARCHAR')
      AND ((t_payment_description IS NULL OR t_payment_description = 'NULL') OR t_payment_description = 'VARCHAR')
      AND ((t_shipping_address IS NULL OR t_shipping_address = 'NULL') OR t_shipping_address = 'VARCHAR')
      AND ((t_checkout_timestamp IS NULL OR t_checkout_timestamp = 'NULL') OR (t_checkout_timestamp = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.checkout_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') AND TRY_CAST(json_extract_string(value, '$.checkout_timestamp') AS TIMESTAMP) IS NOT NULL))
),
msg_checkouts_ordered AS (
    -- Among decodes of one checkout_id the smallest (partition, offset) is first.
    SELECT *, {'p': topic_partition, 'o': topic_offset} AS ingested_at FROM msg_checkouts
),
msg_flags AS (
    SELECT r.topic, r.topic_partition, r.topic_offset, r.value,
           r.topic IN ('clicks', 'checkouts') AND c.topic_offset IS NULL AND k.topic_offset IS NULL AS rejected
    FROM raw_messages r
    LEFT JOIN msg_clicks c ON r.topic = 'clicks' AND c.topic_partition = r.topic_partition AND c.topic_offset = r.topic_offset
    LEFT JOIN msg_checkouts k ON r.topic = 'checkouts' AND k.topic_partition = r.topic_partition AND k.topic_offset = r.topic_offset
)
