-- uses: city_hop_pairs, owners
SELECT h.event_ts, h.card_num, o.passport, o.fio, o.phone
FROM (SELECT card_num, min(trans_date) AS event_ts
      FROM city_hop_pairs
      WHERE card_num IS NOT NULL AND prev_city IS NOT NULL AND terminal_city IS NOT NULL
        AND prev_city <> terminal_city AND CAST(floor(gap_seconds / 3600.0) AS BIGINT) % 24 = 0
      GROUP BY card_num) h
JOIN owners o ON h.card_num = o.card_num
