SELECT date, mwh, temp, hdd, month, weekday, weekend, lag1, lag7, roll7 FROM forecast_frame
