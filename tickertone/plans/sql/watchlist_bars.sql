-- uses: current_bars
SELECT * FROM current_bars
WHERE symbol IN (SELECT symbol FROM watchlist) AND trade_date BETWEEN '2022-01-03' AND '2024-11-29'
