-- uses: stage_transactions, nightly_terminals, owners
SELECT h.business_date, h.event_ts, o.passport, o.fio, o.phone
FROM (SELECT business_date, card_num, min(trans_date) AS event_ts
      FROM (SELECT business_date, card_num, trans_date, terminal_city,
                   lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_ts
            FROM (SELECT t.business_date, t.trans_id, t.card_num, t.trans_date, n.terminal_city
                  FROM stage_transactions t
                  JOIN nightly_terminals n
                    ON t.terminal = n.terminal_id AND t.business_date = n.business_date
                  WHERE t.oper_result = 'SUCCESS') j
            WINDOW w AS (PARTITION BY business_date, card_num
                         ORDER BY trans_date ASC NULLS LAST, trans_id ASC NULLS LAST,
                                  terminal_city ASC NULLS LAST)) p
      WHERE card_num IS NOT NULL AND prev_city IS NOT NULL AND terminal_city IS NOT NULL
        AND prev_city <> terminal_city
        AND CAST(floor(date_diff('second', prev_ts, trans_date) / 3600.0) AS BIGINT) % 24 = 0
      GROUP BY business_date, card_num) h
JOIN owners o ON h.card_num = o.card_num
