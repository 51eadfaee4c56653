SELECT row_number() OVER (ORDER BY patents DESC, inventor_id)::INTEGER AS position, inventor_name AS name, patents
FROM inventor_totals QUALIFY position <= 10
