SELECT passport_num, entry_dt FROM blacklist
