-- uses: judged_rows with candles from extended_candles as extended
SELECT entry.symbol, entry.open_time, entry.horizon, entry.target, live.seq AS emitted_seq
FROM extended AS entry
JOIN extended AS final ON final.symbol = entry.symbol AND final.row_index = entry.row_index + entry.horizon
JOIN accepted_live_candles AS live ON live.symbol = final.symbol AND live.open_time = final.open_time
