-- uses: decoded_messages
SELECT * FROM msg_clicks
