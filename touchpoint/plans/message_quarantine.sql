-- uses: decoded_messages
-- Why each record of either topic fails to decode: the first failed check, in field order.
WITH judged AS (
    SELECT r.topic, r.topic_partition, r.topic_offset, r.value,
           CASE WHEN r.value IS NULL THEN 'null_value'
                WHEN m.topic_offset IS NULL OR m.t_root <> 'OBJECT' THEN 'not_one_json_object'
                WHEN r.topic = 'clicks' THEN CASE
                WHEN NOT ((m.t_click_id IS NULL OR m.t_click_id = 'NULL') OR m.t_click_id = 'VARCHAR') THEN 'bad_click_id'
                WHEN NOT ((m.t_user_id IS NULL OR m.t_user_id = 'NULL') OR m.t_user_id = 'VARCHAR') THEN 'bad_user_id'
                WHEN NOT ((m.t_source IS NULL OR m.t_source = 'NULL') OR m.t_source = 'VARCHAR') THEN 'bad_source'
                WHEN NOT ((m.t_user_agent IS NULL OR m.t_user_agent = 'NULL') OR m.t_user_agent = 'VARCHAR') THEN 'bad_user_agent'
                WHEN NOT ((m.t_ip_address IS NULL OR m.t_ip_address = 'NULL') OR m.t_ip_address = 'VARCHAR') THEN 'bad_ip_address'
                WHEN NOT ((m.t_click_timestamp IS NULL OR m.t_click_timestamp = 'NULL') OR (m.t_click_timestamp = 'VARCHAR' AND regexp_full_match(json_extract_string(m.value, '$.click_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') AND TRY_CAST(json_extract_string(m.value, '$.click_timestamp') AS TIMESTAMP) IS NOT NULL)) THEN 'bad_click_timestamp'
                END
                ELSE CASE
                WHEN NOT ((m.t_checkout_id IS NULL OR m.t_checkout_id = 'NULL') OR m.t_checkout_id = 'VARCHAR') THEN 'bad_checkout_id'
                WHEN NOT ((m.t_user_id IS NULL OR m.t_user_id = 'NULL') OR m.t_user_id = 'VARCHAR') THEN 'bad_user_id'
                WHEN NOT ((m.t_product_id IS NULL OR m.t_product_id = 'NULL') OR m.t_product_id = 'VARCHAR') THEN 'bad_product_id'
                WHEN NOT ((m.t_quantity IS NULL OR m.t_quantity = 'NULL') OR (m.t_quantity IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(m.value, '$.quantity') AS INTEGER) IS NOT NULL) OR (m.t_quantity = 'VARCHAR' AND regexp_full_match(json_extract_string(m.value, '$.quantity'), '[0-9]+') AND TRY_CAST(json_extract_string(m.value, '$.quantity') AS INTEGER) IS NOT NULL)) THEN 'bad_quantity'
                WHEN NOT ((m.t_shipping_cost IS NULL OR m.t_shipping_cost = 'NULL') OR (m.t_shipping_cost IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(round(TRY_CAST(json_extract_string(m.value, '$.shipping_cost') AS DECIMAL(38,18)), 2)) <= 9999.99)) THEN 'bad_shipping_cost'
                WHEN NOT ((m.t_discount IS NULL OR m.t_discount = 'NULL') OR (m.t_discount IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND abs(round(TRY_CAST(json_extract_string(m.value, '$.discount') AS DECIMAL(38,18)), 2)) <= 9999.99)) THEN 'bad_discount'
                WHEN NOT ((m.t_payment_method IS NULL OR m.t_payment_method = 'NULL') OR m.t_payment_method = 'VARCHAR') THEN 'bad_payment_method'
                WHEN NOT ((m.t_payment_status IS NULL OR m.t_payment_status = 'NULL') OR m.t_payment_status = 'VARCHAR') THEN 'bad_payment_status'
                WHEN NOT ((m.t_payment_description IS NULL OR m.t_payment_description = 'NULL') OR m.t_payment_description = 'VARCHAR') THEN 'bad_payment_description'
                WHEN NOT ((m.t_shipping_address IS NULL OR m.t_shipping_address = 'NULL') OR m.t_shipping_address = 'VARCHAR') THEN 'bad_shipping_address'
                WHEN NOT ((m.t_checkout_timestamp IS NULL OR m.t_checkout_timestamp = 'NULL') OR (m.t_checkout_timestamp = 'VARCHAR' AND regexp_full_match(json_extract_string(m.value, '$.checkout_timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') AND TRY_CAST(json_extract_string(m.value, '$.checkout_timestamp') AS TIMESTAMP) IS NOT NULL)) THEN 'bad_checkout_timestamp'
                END END AS reason
    FROM raw_messages r
    LEFT JOIN msg_typed m ON m.topic = r.topic AND m.topic_partition = r.topic_partition
                         AND m.topic_offset = r.topic_offset
    WHERE r.topic IN ('clicks', 'checkouts')
)
SELECT topic, topic_partition, topic_offset, value, reason FROM judged WHERE reason IS NOT NULL
