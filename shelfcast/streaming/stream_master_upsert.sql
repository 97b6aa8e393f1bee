-- uses: latest_feed_reports
SELECT * FROM latest_feed_reports
