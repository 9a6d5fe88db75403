SELECT response_id, item_no, symbol, COLUMNS('^(open|high|low|close|volume)$')::DOUBLE AS "\0",
       timestamp, source
FROM (${sources.candle_items})
