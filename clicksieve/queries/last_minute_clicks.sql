-- Clicks per ad and address since one minute before the bound time. Clicks dated after it count too.
SELECT ad_id, ip_address, count(*) AS clicks_in_minute
FROM {clicks}
WHERE click_time >= timestampadd(MINUTE, -1, :now)
GROUP BY ALL
