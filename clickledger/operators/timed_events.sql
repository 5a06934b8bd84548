SELECT * FROM decoded_tracking WHERE ticks IS NOT NULL
