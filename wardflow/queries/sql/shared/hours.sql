-- The length of a stay, with both of its times cut to whole seconds.
(epoch(date_trunc('second', discharge_time)) - epoch(date_trunc('second', admission_time))) / 3600
