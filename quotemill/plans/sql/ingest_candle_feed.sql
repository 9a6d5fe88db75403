WITH ${plans.response_rows}, ${plans.appended_rows} SELECT * FROM new_candles
