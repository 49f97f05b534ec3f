-- Clean bars whose bar values and non-recursive features are all present: the rows the price
-- feature table keeps (exponential averages and MACD are never missing), with the label.
SELECT b.symbol, b.trade_date, r.target
FROM clean_bars b
JOIN return_features r USING (symbol, trade_date)
JOIN volume_stats v USING (symbol, trade_date)
JOIN band_stats t USING (symbol, trade_date)
WHERE r.log_return IS NOT NULL AND r.return_lag_1 IS NOT NULL AND r.return_lag_2 IS NOT NULL
  AND r.return_lag_3 IS NOT NULL AND r.return_lag_5 IS NOT NULL AND r.price_change_5d IS NOT NULL
  AND r.price_change_10d IS NOT NULL AND r.price_change_20d IS NOT NULL
  AND v.high_low_ratio IS NOT NULL AND v.open_close_ratio IS NOT NULL AND v.volatility_5d IS NOT NULL
  AND v.volatility_10d IS NOT NULL AND v.volatility_20d IS NOT NULL AND v.volume_change IS NOT NULL
  AND v.volume_ma_5 IS NOT NULL AND v.volume_ma_20 IS NOT NULL AND v.volume_ratio_5d IS NOT NULL
  AND v.volume_ratio_20d IS NOT NULL AND v.price_volume_trend IS NOT NULL
  AND t.sma_5 IS NOT NULL AND t.sma_10 IS NOT NULL AND t.sma_20 IS NOT NULL AND t.price_to_sma_5 IS NOT NULL
  AND t.price_to_sma_20 IS NOT NULL AND t.rsi_14 IS NOT NULL AND t.bollinger_upper IS NOT NULL
  AND t.bollinger_lower IS NOT NULL AND t.bollinger_width IS NOT NULL AND t.bollinger_position IS NOT NULL
