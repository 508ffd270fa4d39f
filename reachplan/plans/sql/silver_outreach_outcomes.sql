@clean@
