SELECT symbol, date_string, timed, book_maxbid AS maxbid, book_minask AS minask FROM {{fill_gaps}}
