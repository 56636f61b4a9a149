"""Column functions that use only built-in expressions and behave the same with ANSI mode on or off."""
