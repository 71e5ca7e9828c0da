-- Card extract without the last character of the card number.
SELECT card_num, account_num, update_dt FROM (
  SELECT substr(card_num, 1, greatest(length(card_num) - 1, 0)) AS card_num,
         account AS account_num, create_dt AS update_dt
  FROM src_cards) s
WHERE coalesce(length(card_num) <= 20, true) AND coalesce(length(account_num) <= 20, true)
