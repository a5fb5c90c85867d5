"""Labelled web pages from which the main-text model learns.

Made-up pages in the layouts that news sites, blogs, forums, shops and
documentation use. A block that starts with ``¶`` belongs to the main text;
every other block is menu, notice, advert, comment or other furniture.
"""

PAGES = (
    """<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/w>World</a></li><li><a href=/s>Sport</a></li></ul></nav>
    <div class="ad">Buy two, get one free this week.</div>
    <article><h1>¶River rises after a week of rain</h1><p>¶The river rose by two metres on Monday, and the lower town was cut off.</p>
    <p>¶Nobody was hurt.</p><p>¶Yes.</p><p>¶Schools | shops | and the market stayed shut, the mayor said in the evening.</p></article>
    <footer>&copy; 2021 example.com. All rights reserved.</footer></body></html>""",
    """<body><header><a href=/>The Daily Page</a><p>News you can use.</p></header><main><article><p>¶A short one.</p>
    <p>¶Prices 12, 14 and 19 were drawn</p><ul><li>¶first prize</li><li>¶second prize</li></ul><blockquote>¶I never win anything.</blockquote>
    <aside>Related: how the lottery works</aside><p>¶The next draw is on Friday.</p>
    <div class="share"><a href=#>Share</a> <a href=#>Tweet</a></div></article>
    <section class="comments"><h3>3 comments</h3><p>I was there and it was great, thank you for the report.</p><p>First!</p></section></main>
    <footer><ul><li><a href=/i>Imprint</a></li><li><a href=/p>Privacy</a></li></ul></footer></body>""",
    """<body><div id="cookie-notice"><p>We use cookies to improve your visit. By going on you agree.</p><button>Accept</button></div>
    <div class="menu"><a href=/a>Articles</a> <a href=/b>About</a></div>
    <div class="content"><h2>¶How to mend a bicycle tube</h2><p>¶Take the wheel off, then lift the tyre with two levers.</p>
    <pre>¶pump; listen; mark the hole</pre><p>¶Let the glue dry for five minutes before you put the patch on.</p>
    <table><tr><td>¶Patch</td><td>¶25 mm</td></tr></table></div>
    <div class="sidebar"><h4>Popular</h4><p>Ten lakes that you can reach by train</p><p>What the new timetable brings</p></div>
    <div class="footer">Contact us by post or telephone.</div></body>""",
    """<body><div id="header"><h1>Garden Blog</h1></div><div id="main"><div class="post"><h2>¶Tomatoes in June</h2>
    <p>¶They need a stick, water and patience, and they need them every day.</p><p>¶Mine are red.</p><p>¶© is a sign that I dislike.</p></div>
    <div id="comments"><div class="comment"><p>Mine are still green, although I water them every morning.</p></div>
    <form><label>Your name</label><p>Leave a reply. Your address is not shown.</p></form></div></div>
    <div class="widget"><p>Subscribe to the letter and never miss a post.</p></div><div id="footer"><p>Powered by a blog engine</p></div></body>""",
    """<body><div role="navigation"><a href=1>Docs</a><a href=2>Blog</a></div><div role="main"><h1>¶Install</h1><p>¶Download the archive and unpack it.</p>
    <ol><li>¶Run the installer.</li><li>¶Choose a folder.</li></ol><p>¶See <a href=x>the list of options</a> for more.</p></div>
    <div role="complementary"><p>On this page</p><ul><li><a href=#a>Install</a></li></ul></div>
    <div role="contentinfo"><p>Last changed in May.</p></div></body>""",
    """<body><div class="banner promo"><p>Summer sale: all shoes at half price until Sunday.</p></div><section class="article-body">
    <p>¶The council voted on the new bridge late on Tuesday, after four hours of debate.</p><p>¶It will cost eight million.</p>
    <div class="ad advert"><p>Cheap flights to the sun, book now.</p></div><p>¶Work begins in spring.</p></section>
    <div class="related"><p>More on this: the old bridge and its history</p></div><div class="newsletter"><form><p>Get our letter every morning.</p></form></div></body>""",
    """<body><p><a href=/>Home</a> | <a href=/n>News</a> | <a href=/c>Contact</a></p><h1>¶A walk along the coast</h1>
    <p>¶We left the village at seven and followed the path down to the sea, where the wind was strong.</p>
    <p>¶By noon we had reached the lighthouse, and the sun came out at last.</p><p><a href=/p>Previous</a> <a href=/n>Next</a></p><p>Copyright 2019</p></body>""",
    """<body><nav><a href=/1>One</a></nav><article><header><h1>¶Council of cats</h1></header><p>¶Cats sleep for most of the day; nobody knows why.</p>
    <div class="notice"><p>This article is for members. Log in to read on.</p></div><p>¶At night they wander.</p><figure><figcaption>¶A cat on a wall</figcaption></figure>
    <form><p>Vote: do you like cats?</p></form><div class="comments"><p>My cat sleeps even more than that, about twenty hours.</p></div></article>
    <aside><p>Dogs are the topic of next week's issue.</p></aside><footer><p>Printed on paper.</p></footer></body>""",
)
