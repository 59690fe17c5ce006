SELECT date, mwh, temp, hdd, month, weekday, weekend FROM daily_demand
