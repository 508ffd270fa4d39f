@candidates@
