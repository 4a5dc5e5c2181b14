-- uses: judged_logs
SELECT * FROM judged_logs WHERE status = 'accepted'
